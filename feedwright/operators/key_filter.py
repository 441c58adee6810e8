"""A Bloom filter that identifies, without a shuffle, rows whose key is definitely absent from another table."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.storage.scratch import checkpoint

_BITS_PER_KEY, _KEYS_PER_WORD = 4, 6
_WORDS_PER_BLOCK, _MAX_BLOCKS = 512, 16_384
# The low bits of a hash select the key's word and bit mask within a block; the high bits select the block.
_MARK_BITS = 6 * _BITS_PER_KEY + int(math.log2(_WORDS_PER_BLOCK))
_BLOCK, _WORDS = "_filter_block", "_filter_words"


class BloomFilter:
    """A blocked Bloom filter over the 64-bit ``key_hash`` of ``num_keys`` rows, using about 11 bits per key.

    It has no false negatives and a false positive rate of about 2%. The filter is broadcast and capped at 64 MB,
    so the false positive rate rises beyond 50 million keys.
    """

    def __init__(self, rows: DataFrame, key_hash: Column, num_keys: int):
        num_blocks = min(
            math.ceil(max(num_keys, 1) / (_KEYS_PER_WORD * _WORDS_PER_BLOCK)),
            _MAX_BLOCKS,
        )
        block = F.shiftrightunsigned(key_hash, _MARK_BITS) % num_blocks
        low_bits = key_hash.bitwiseAND((1 << _MARK_BITS) - 1)
        # Shuffling one array per block takes far less space than one row per key.
        hashes_by_block = rows.groupBy(block.alias(_BLOCK)).agg(
            F.collect_list(low_bits).alias("marks")
        )
        key_entries = F.transform(
            "marks", lambda x: _word_entry(_word_index(x), _bit_mask(x))
        )
        zero_entries = F.transform(
            F.sequence(F.lit(0), F.lit(_WORDS_PER_BLOCK - 1)),
            lambda i: _word_entry(i, F.lit(0)),
        )
        entries = hashes_by_block.select(
            _BLOCK, F.inline(F.concat(key_entries, zero_entries))
        )
        words = entries.groupBy(_BLOCK, "word").agg(F.bit_or("bits").alias("bits"))
        sorted_words = F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
        self._blocks = F.broadcast(
            checkpoint(words.groupBy(_BLOCK).agg(sorted_words.alias(_WORDS)))
        )
        word_index = _word_index(key_hash)
        mask = _bit_mask(key_hash)
        self._passes = (block == F.col(_BLOCK)) & (
            F.col(_WORDS)[word_index].bitwiseAND(mask) == mask
        )

    def split(
        self, rows: DataFrame, unless: Column | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and the rest. Rows that satisfy ``unless`` go with the rest."""
        condition = self._passes if unless is None else self._passes & ~unless
        return rows.join(self._blocks, condition, "left_semi"), rows.join(
            self._blocks, condition, "left_anti"
        )


def _word_entry(word_index: Column, mask: Column) -> Column:
    return F.struct(word_index.alias("word"), mask.cast("bigint").alias("bits"))


def _word_index(key_hash: Column) -> Column:
    """Return the index of a key's word within its block."""
    return (F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % _WORDS_PER_BLOCK).cast(
        "int"
    )


def _bit_mask(key_hash: Column) -> Column:
    """Return the mask of bits that a key sets in its word. Each position comes from six bits of the hash."""
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

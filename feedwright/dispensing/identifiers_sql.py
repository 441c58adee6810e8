"""DuckDB SQL equivalents of the jobs in ``identifiers``."""

SEARCH_RESULTS = """
SELECT *, if(id_type = 'patient_id', 'https://portal.example/patient/' || original_id, NULL) AS link FROM (
    SELECT 1 AS search_no, * FROM id_crosswalk WHERE recipient_id LIKE 'QUILL%'
    UNION ALL
    SELECT 2, * FROM id_crosswalk WHERE original_id IN ('9000000001', '16000000000', ' 16000000001')
    UNION ALL
    SELECT 3, * FROM id_crosswalk
    WHERE (recipient_id LIKE 'BRINDL%' OR recipient_id LIKE 'THORN%')
    AND obfuscated_id IN ('A00000000002', 'a00000000003')
)
"""

PATIENTS_ON_HOLD = """
SELECT * FROM id_crosswalk
WHERE id_type = 'patient_id'
AND original_id IN (SELECT patient_id::VARCHAR FROM order_lines WHERE line_status = 'ON_HOLD')
"""

AMBIGUOUS_IDS = " UNION ALL ".join(
    f"""
    SELECT recipient_id, id_type, '{side}' AS id_side, {side}_id AS id_value,
           list_sort(list(DISTINCT {other_side}_id)) AS partners
    FROM id_crosswalk WHERE COLUMNS(*) IS NOT NULL
    GROUP BY recipient_id, id_type, id_value HAVING count(DISTINCT {other_side}_id) > 1
    """ for side, other_side in (("original", "obfuscated"), ("obfuscated", "original"))
)

PATIENTS_WITHOUT_OBFUSCATED_ID = """
SELECT upper(manufacturer) AS recipient_id, 'patient_id' AS id_type, patient_id::VARCHAR AS original_id
FROM order_lines JOIN product_codes USING (product_code)
WHERE row_state = 'stored' AND manufacturer IS NOT NULL AND patient_id IS NOT NULL
EXCEPT
SELECT recipient_id, id_type, original_id FROM id_crosswalk WHERE obfuscated_id IS NOT NULL
"""

EDITED_PRODUCT_MAP = """
SELECT manufacturer, product_code FROM product_codes own
WHERE row_state = 'add' OR (row_state = 'stored' AND NOT EXISTS (
    SELECT 1 FROM product_codes removal
    WHERE removal.row_state = 'remove' AND removal.manufacturer IS NOT DISTINCT FROM own.manufacturer
    AND removal.product_code IS NOT DISTINCT FROM own.product_code
))
"""

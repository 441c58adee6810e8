"""Writing raw copies, staged batches, named report files and database tables."""

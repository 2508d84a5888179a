"""Data sources: Parquet tables, directories of video files, and decoded video frames."""

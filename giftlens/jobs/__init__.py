"""Jobs: each reads the stored tables under a data folder and returns a
DataFrame. Every function has the signature ``(spark, data_dir)``; the
folder holds one Parquet table per input (``donations.parquet`` etc.)."""

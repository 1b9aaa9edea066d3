"""Jobs: each reads the tables of a data folder, runs operators and writes its outputs.

Every job takes ``(spark, data_dir, out_dir=None)``; without ``out_dir`` it writes
below the session's output root (see ``stationwx.session``).
"""

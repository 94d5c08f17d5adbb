"""Jobs: each reads the survey tables under a root folder and returns one DataFrame.

A job function takes (spark, root), where `root` holds `<name>.parquet` for the
tables `lidar_points`, `tiles`, `run_files` and `config_labels`. Jobs that write
(models, run tables, quarantine tables) put their outputs in a fresh folder
under the session's shared checkpoint folder.
"""

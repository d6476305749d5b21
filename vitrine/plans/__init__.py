"""Jobs bound to a folder of tables: each takes ``(spark, root)`` plus options.

``root`` holds ``<table>.parquet`` for each input. Jobs that write take an
output folder, or use a fresh folder under the shared checkpoint directory.
"""

"""Jobs over named input tables.

Every public function here takes ``(spark, tables_dir)``: a directory that
holds the input tables as ``<name>.parquet``. Jobs that write outputs put
them in a fresh folder under the session's shared checkpoint folder and
return what they read back.
"""

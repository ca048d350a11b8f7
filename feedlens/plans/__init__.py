"""Jobs: each reads the tables of a store folder, runs one report or table load, and returns
its result as a DataFrame. Every job has the signature ``(spark, source_dir)``; its anchors
come from ``RunSettings.from_spark(spark)``.
"""

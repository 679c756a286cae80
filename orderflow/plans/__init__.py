"""Jobs ``name_job(spark, root)`` that read the tables under ``root`` and run operators."""

"""The jobs. Each module holds DataFrame -> DataFrame operators plus ``*_job(spark, root)``
entry points that read the raw tables under ``root`` and run one report or pipeline step."""

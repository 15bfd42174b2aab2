"""Ready-made stream jobs.

Each job runs its stream to completion in a fresh run folder under
``spark.checkpoint.dir`` and returns the result as a batch DataFrame read
from what the stream wrote. Jobs in ``copies``, ``feeds``, ``launch``,
``records`` and ``wordcount`` take ``(spark, folder)``, where the folder
holds the input tables as ``<table>.parquet`` files; jobs in ``files`` take
``(spark, landing)``, the root holding ``text/``, ``json/`` and ``csv/``
folders of landed files.
"""

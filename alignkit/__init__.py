"""alignkit: the table side of fine-tuning and aligning language models, on Spark.

Column functions live in ``alignkit.functions``, DataFrame operators in
``alignkit.operators``, table readers in ``alignkit.sources``, runnable jobs
over a folder of tables in ``alignkit.plans`` and streaming jobs in
``alignkit.streaming``.
"""

__version__ = "0.1.0"

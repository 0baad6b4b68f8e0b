"""Reading the text tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from linkpulse.session import configure, new_work_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The text table ``name`` under ``folder``."""
    return configure(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder of the shared checkpoint area and read back.

    The table has no lineage, survives lost executors, and generated ids in it
    are fixed. Joins read it through an exchange of its own, so adaptive
    execution can split their hot keys.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_definition(folder: str | None, name: str) -> str:
    """The JSON text of a tokenizer in ``folder``, by default that in TOKENIZER_DIR.

    It is read on the driver and sent to the workers, which need no such file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()

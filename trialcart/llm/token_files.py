"""Token counts of the documents in flat token files.

A file is nothing but token ids of fixed width, with an end-of-document id
after each document, and no index.  Files are read in blocks.  Each block is
searched for the id as a whole, and the documents that cross block borders are
put together from a running sum over the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 4 << 20


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def count_tokens(spark: SparkSession, files: DataFrame, end_id: int, dtype: str = "<u2",
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``(path, document, n_tokens)`` for every document in ``files(path, bytes)``.

    ``document`` counts from 0 in each file, and ``n_tokens`` leaves out the
    end-of-document id.  Two such ids in a row enclose an empty document.  Tokens
    after the last one form a last document; an empty file has none.  Files of a
    size that is no whole number of ids are an error.
    """
    width = np.dtype(dtype).itemsize
    blocks = (files.select("path", F.col("bytes").cast("long").alias("bytes")).distinct()
              .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(
                  F.ceil(F.col("bytes") / (width * block_tokens)) - 1, F.lit(0).cast("long")))))
              .repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, size, block in zip(batch["path"], batch["bytes"], batch["block"]):
                if size % width:
                    raise ValueError(f"{path} does not hold whole ids of {width} bytes")
                store, inner = open_store(path)
                with store.open_input_file(inner) as file:
                    ids = np.frombuffer(file.read_at(min(width * block_tokens, size - block * width * block_tokens),
                                                     block * width * block_tokens), dtype)
                at = np.flatnonzero(ids == end_id)
                last = (block + 1) * width * block_tokens >= size
                # What stands behind the last end in a block goes on in the next one.
                yield pd.DataFrame({"path": path, "block": block, "ends": [len(at)], "tail": [len(ids) - (at[-1] + 1 if len(at) else 0)],
                                    "sizes": [np.diff(at, prepend=-1) - 1], "last": last})

    found = blocks.mapInPandas(scan, "path string, block long, ends long, tail long, sizes array<long>, last boolean")
    # Blocks are few: one row for millions of tokens.  A block's carry is all tails since the last block with an end.
    order = Window.partitionBy("path").orderBy("block")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    run = (found.withColumn("first", F.coalesce(F.sum("ends").over(earlier), F.lit(0)))
           .withColumn("upto", F.coalesce(F.sum("tail").over(earlier), F.lit(0)))
           .withColumn("before", F.max(F.when(F.col("ends") > 0, F.col("upto"))).over(earlier))
           .withColumn("carry", F.col("upto") - F.coalesce("before", F.lit(0))))
    open_end = F.when(F.col("ends") > 0, F.col("tail")).otherwise(F.col("tail") + F.col("carry"))
    sizes = F.concat(F.transform("sizes", lambda n, i: F.when(i == 0, n + F.col("carry")).otherwise(n)),
                     F.when(F.col("last") & (open_end > 0), F.array(open_end)).otherwise(F.array().cast("array<bigint>")))
    return (run.select("path", "first", F.posexplode(sizes).alias("at", "n_tokens"))
            .select("path", (F.col("first") + F.col("at")).alias("document"), "n_tokens"))

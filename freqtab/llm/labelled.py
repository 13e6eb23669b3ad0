"""A bounded sample of labelled texts, for models that are trained on the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, text_col: str, id_col: str, max_texts: int,
                   max_bytes: int = 65536) -> tuple[list[bytes], np.ndarray]:
    """At most ``max_texts`` texts with their labels (0 or 1), the same ones on every run.

    The sample is drawn by a hash of the id from the rows of ``labels`` whose
    label is known; the ids alone are sent to the scan of ``docs``. Of a text of
    more than ``max_bytes``, one piece of that size is taken, chosen by the
    same hash, so that the sample fits the driver whatever the texts are. Null
    texts count as empty.
    """
    drawn = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("__label"))
             .orderBy(F.xxhash64("__id"), "__id", "__label").limit(max_texts))
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    pieces = F.greatest(F.ceil(F.octet_length(text) / max_bytes), F.lit(1))
    piece = F.substring(text, (F.pmod(F.xxhash64(id_col), pieces) * max_bytes + 1).cast("int"), F.lit(max_bytes))
    rows = (docs.select(F.col(id_col).alias("__id"), piece.alias("__text"))
            .join(F.broadcast(drawn), "__id")
            .orderBy("__id", "__label", "__text").limit(max_texts)
            .toArrow())
    return rows["__text"].to_pylist(), rows["__label"].to_numpy().astype(np.int64)

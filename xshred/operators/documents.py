"""Per-document checks built from the splitter's document skeletons."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xshred.operators import tokenizer

_REPORT = T.StructType([
    T.StructField("skeleton_ok", T.BooleanType()),
    T.StructField("closed_ws", T.BooleanType()),
    T.StructField("closed_ws_comments", T.BooleanType()),
])


@F.pandas_udf(_REPORT)
def _skeleton_report(skeleton: pd.Series, root_name: pd.Series) -> pd.DataFrame:
    rows = [tokenizer.skeleton_report(s or "", r if isinstance(r, str) else None)
            for s, r in zip(skeleton, root_name)]
    return pd.DataFrame(rows, columns=["skeleton_ok", "closed_ws", "closed_ws_comments"])


def document_report(files: DataFrame) -> DataFrame:
    """Add ``wellformed``, ``root_closed`` and ``ends_with_root`` per document.

    ``wellformed``: the whole document is one well-formed XML document (every
    record good and the text around them well-formed).  ``root_closed``: it
    ends, apart from white space and comments, with the root's end tag.
    ``ends_with_root``: the same without allowing trailing comments.
    """
    rep = _skeleton_report(F.col("skeleton"), F.col("root_name"))
    return (
        files.withColumn("_rep", rep)
        .withColumn("wellformed", F.col("_rep.skeleton_ok") & (F.col("corrupt_records") == 0))
        .withColumn("root_closed", F.col("_rep.closed_ws_comments"))
        .withColumn("ends_with_root", F.col("_rep.closed_ws"))
        .drop("_rep")
    )

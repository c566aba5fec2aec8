"""Tables kept between the steps of a job, and text read piece by piece."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame

from ledgerline.session import shared_dir

WHITE = re.compile(r"\s")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps start from the written rows, so a lost executor costs no more
    than the tasks it was running.
    """
    folder = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def pieces(text: str, size: int = 1 << 20) -> Iterator[str]:
    """A text in pieces of about ``size`` characters, cut at white space, so that memory stays bounded."""
    start = 0
    while len(text) - start > size:
        cut = WHITE.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]

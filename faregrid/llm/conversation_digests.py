"""Digests that show whether formatted conversations hold all that went in."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame

from faregrid.llm.chat_templates import read_turns, unescape

_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation of ``format_conversations`` (turn template), read back from the formatted text.

    ``turns_sha256`` covers role, newline, text, newline of every turn;
    ``loss_chars`` and ``loss_sha256`` cover the learned text without escapes.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(batch["conv_id"].astype("Int64"), batch["formatted"], batch["learned"]))
        out = []
        for conv_id, parts in groupby(rows, key=lambda row: None if row[0] is pd.NA else int(row[0])):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            counts = {"turns": 0, "loss": 0, "formatted": 0}

            def texts() -> Iterator[str]:
                for _, text, spans in parts:
                    counts["formatted"] += len(text)
                    for span in spans:
                        learned = unescape(text[span["start"] : span["end"]])
                        counts["loss"] += len(learned)
                        loss.update(learned.encode("utf-8", "surrogatepass"))
                    yield text

            for role, text in read_turns(texts()):
                counts["turns"] += 1
                turns.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
            out.append((conv_id, counts["turns"], turns.hexdigest(), counts["loss"], loss.hexdigest(), counts["formatted"]))
            if len(out) == 10_000:
                yield _frame(out)
                out = []
        yield _frame(out)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.select("conv_id", "formatted", "learned").mapInPandas(digest, _SCHEMA)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in _SCHEMA.split(", ")]).astype({"conv_id": "Int64"})

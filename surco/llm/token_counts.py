"""Token counts of documents: how long each text is for a model, without keeping any ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from surco.llm.encoding import read_definition, text_encoder
from surco.llm.words import text_slices

WHITE = " \t\n\x0b\x0c\r"


def safe_pieces(text: str, max_chars: int) -> list[str]:
    """Cut a text after white space into pieces of about ``max_chars``; a longer word stays whole."""
    pieces, start = [], 0
    while len(text) - start > max_chars:
        cut = max(text.rfind(c, start, start + max_chars) for c in WHITE)
        if cut < start:
            cut = min((p for c in WHITE if (p := text.find(c, start + max_chars)) >= 0), default=len(text) - 1)
        pieces.append(text[start : cut + 1])
        start = cut + 1
    return [*pieces, text[start:]]


def count_tokens(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                 batch_bytes: int = 16 << 20) -> DataFrame:
    """``(id, n_bytes, n_tokens)`` of every row, for the tokenizer in a ``tokenizers`` JSON file.

    Texts are encoded in batches of about ``batch_bytes``; where the tokenizer
    drops white space, longer texts are cut there and their counts added up.
    Only lengths leave the workers.  A null or empty text has 0 bytes and 0
    tokens; repeated rows are counted one by one; an empty table gives no rows;
    further columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition.value)
        for batch in batches:
            ids, texts = batch.columns
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            totals = []
            for _, part in text_slices(texts, batch_bytes):
                if len(part) == 1 and encoder.by_word and part[0].is_valid and len(part[0].as_py()) > batch_bytes:
                    pieces = safe_pieces(part[0].as_py(), batch_bytes)
                    totals.append([sum(int(encoder.count(pa.array([p]))[0]) for p in pieces)])
                else:
                    totals.append(encoder.count(part))
            counts = np.concatenate(totals) if totals else []
            yield pa.RecordBatch.from_arrays([ids, sizes, pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    return rows.mapInArrow(count, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long"
                           ).withColumnRenamed("id", id_column)

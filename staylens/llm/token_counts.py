"""Token counts of whole documents, however long."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from staylens.llm import tokenizers
from staylens.llm.scan import scan_texts


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    limit: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk: int = tokenizers.CHUNK_CHARS,
    overlap: int = tokenizers.OVERLAP_CHARS,
) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than `limit` tokens.

    Returns (id, n_bytes, n_tokens, over_limit), one row per input row,
    repeated rows and null ids included. Begin, end and other added ids are
    not counted; a special token's string inside a text is, as one token. A
    null text counts as empty: 0 bytes, 0 tokens. Long texts are encoded in
    overlapping chunks, see `tokenizers.encode`.
    """

    def measure(texts: pa.Array) -> dict[str, list]:
        tokenizer = tokenizers.load(tokenizer_path)
        whole = texts.fill_null("").to_pylist()
        counts = [sum(map(len, tokenizers.encode(tokenizer, text, chunk, overlap))) for text in whole]
        return {
            "n_bytes": pa.array([len(text.encode()) for text in whole], pa.int64()),
            "n_tokens": pa.array(counts, pa.int64()),
            "over_limit": pa.array([n > limit for n in counts], pa.bool_()),
        }

    return scan_texts(
        docs, [id_column], text_column, measure, "n_bytes long, n_tokens long, over_limit boolean"
    )

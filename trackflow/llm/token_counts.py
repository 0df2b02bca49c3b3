"""Exact token counting that skips BPE merges for words known to encode to a single token."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trackflow.llm.tasks import chunk_texts, decode_texts, select_encoded_texts
from trackflow.llm.word_bpe import ENCODED_CHARS, broadcast_encoder

_COUNT_COLUMNS = ["n_bytes", "n_tokens", "n_whole_tokens"]


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_whole_tokens`` per row, without a shuffle.

    Each vocabulary entry is first encoded on its own to verify that it yields a single token.
    Pre-tokens that match a verified entry count as one token each (``n_whole_tokens``); only the
    rest go through BPE merges. No special tokens are added, but a special token that appears
    literally in a text counts as one token.

    Null texts are treated as empty and have zero counts. Texts are never truncated. Null and
    duplicate ids are preserved, with one output row per input row, and other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_tokens, n_whole_tokens = np.zeros((2, batch.num_rows), np.int64)
            for text_indices, segments in chunk_texts(
                decode_texts(batch["text"]), ENCODED_CHARS
            ):
                encoded = get_encoder().encode(segments)
                np.add.at(n_tokens, text_indices, encoded.per_text(encoded.lengths))
                np.add.at(
                    n_whole_tokens, text_indices, encoded.per_text(encoded.is_whole)
                )
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            yield pa.record_batch(
                [batch["doc_id"], n_bytes, n_tokens, n_whole_tokens],
                ["doc_id", *_COUNT_COLUMNS],
            )

    texts = select_encoded_texts(docs)
    return texts.mapInArrow(
        count_partition,
        ", ".join(f"{name} long" for name in ["doc_id", *_COUNT_COLUMNS]),
    )

"""Arrow batches of documents in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

#: Text bytes of a block, unless one document alone is longer.
BLOCK_BYTES = 2_000_000
#: Texts of a block.  Shingle sets keep a text's number in 14 bits.
BLOCK_TEXTS = 10_000


def text_blocks(batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """``(doc ids, texts)`` of batches whose first columns are an id and a binary text; null texts are empty."""
    for ids, texts in (batch.columns[:2] for batch in batches):
        start, size, block = 0, 0, []
        for i, text in enumerate(texts):
            text = text.as_py() or b""
            if block and (size + len(text) > block_bytes or len(block) == BLOCK_TEXTS):
                yield ids.slice(start, len(block)), block
                start, size, block = i, 0, []
            block.append(text)
            size += len(text)
        if block:
            yield ids.slice(start, len(block)), block

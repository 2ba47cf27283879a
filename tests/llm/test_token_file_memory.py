"""What a task that writes token files keeps in memory."""

from __future__ import annotations

import io

import pyarrow as pa

from strata.llm import token_files
from strata.llm.storage import tokenizer_bytes


def test_open_block_does_not_keep_the_texts():
    texts = ["many plain words " * 6_000] * 10
    batch = pa.record_batch([pa.array(range(10)), pa.array(texts)], names=["doc_id", "text"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as out:
        out.write_batch(batch)
    message, held = sink.getvalue().to_pybytes(), []

    def arriving():
        for _ in range(8):
            held.append(pa.total_allocated_bytes())
            # A batch that comes through a pipe is one buffer for all columns.
            yield pa.ipc.open_stream(io.BytesIO(message)).read_next_batch()

    rows = list(token_files.blocks(arriving(), tokenizer_bytes(None), 0))
    assert sum(r.column("n_ids")[0].as_py() for r in rows) > 8 * 10 * 18_000
    assert held[-1] - held[0] < 3 * batch.nbytes

"""Tables of token ids and of decoded texts, against the tiktoken library and as a round trip."""

from __future__ import annotations

import os

import tiktoken

from cinelytics.llm import byte_bpe


def test_ids_equal_the_library_and_decode_to_the_texts(spark):
    texts = ["River one", "", None, "  Été 😀\n\n  12345 naïve", "a" * 700, "River one"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    ids = byte_bpe.encode(docs)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        library = tiktoken.Encoding("multi", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(file.read()), special_tokens={})
    found = {r.doc_id: r.ids for r in ids.collect()}
    assert found == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in byte_bpe.decode(ids).collect()} == {i: t or "" for i, t in enumerate(texts)}
    part = spark.createDataFrame([(1, library.encode_ordinary("😀")[:1]), (2, None)], "doc_id long, ids array<int>")
    assert [r.text for r in byte_bpe.decode(part).orderBy("doc_id").collect()][1] == ""
    assert byte_bpe.encode(docs.limit(0)).count() == 0

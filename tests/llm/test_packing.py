import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from shelfsift.llm.packing import (
    Piece,
    harmonic_bin_pack,
    pack_documents,
    assemble_sequences,
)
from shelfsift.llm.queries import packed_pieces, load_word_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    table,
    collect_sorted_tuples,
)


def run_packing(lengths, capacity, slack):
    pieces = (
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    )
    return list(harmonic_bin_pack(pieces, capacity, slack))


@given(st.lists(st.integers(1, 700)), st.integers(1, 300), st.integers(0, 300))
def test_packs_each_token_exactly_once_within_capacity(lengths, capacity, slack):
    sequences = run_packing(lengths, capacity, slack)
    assert all(
        0 < sum(len(piece.ids) for piece in pieces) <= capacity for pieces in sequences
    )
    assert all(piece.ids[0] == piece.start for pieces in sequences for piece in pieces)
    tokens = sorted(
        (piece.doc_id, token)
        for pieces in sequences
        for piece in pieces
        for token in piece.ids
    )
    assert tokens == [
        (doc_id, token)
        for doc_id, length in enumerate(lengths)
        for token in range(length)
    ]


def test_size_class_k_packs_k_pieces_per_sequence():
    sequences = run_packing([60, 40, 26, 24] * 12, capacity=100, slack=100)
    lengths = {tuple(len(piece.ids) for piece in pieces) for pieces in sequences}
    assert lengths == {(60,), (40,) * 2, (26,) * 3, (24,) * 4}


def test_packs_entire_corpus_with_low_padding(spark, corpus, library_tokenizer):
    pieces_df = packed_pieces(spark, corpus)
    assert "Exchange" not in get_executed_plan(pieces_df)
    pieces_by_document = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for piece in pieces_df.collect():
        pieces_by_document[piece.doc_id].append(piece)
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for row in table(corpus, "documents"):
        token_ids = np.array(
            [*library_tokenizer.encode(row["text"], add_special_tokens=False).ids, 1],
            "<u4",
        )
        pieces = sorted(pieces_by_document[row["doc_id"]])
        assert [piece.start for piece in pieces] + [len(token_ids)] == [
            0,
            *accumulate(p.length for p in pieces),
        ]
        for piece in pieces:
            assert (piece.ids_crc32, piece.doc_tokens) == (
                zlib.crc32(token_ids[piece.start :][: piece.length]),
                len(token_ids),
            )
    sequence_lengths = []
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1]))
        sequence_lengths.append(sum(lengths))
    assert max(sequence_lengths) == 2048 and np.mean(sequence_lengths) > 0.99 * 2048


def test_assembles_padded_sequences_from_edge_case_rows(spark, library_tokenizer):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice"]
    docs_df = documents(
        spark, texts, ids=[None, *range(len(texts) - 2), len(texts) - 3]
    )
    pieces_df = pack_documents(docs_df, load_word_tokenizer(), end_id=1, capacity=64)
    tokens = []
    for sequence in assemble_sequences(pieces_df, capacity=64, pad_id=7).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(token_ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 64
        )
        assert set(token_ids[sequence.n_tokens :]) <= {7}
        tokens += token_ids[: sequence.n_tokens]
    assert sorted(tokens) == sorted(
        token
        for text in texts
        for token in [*library_tokenizer.encode(text or "").ids, 1]
    )
    assert (
        pack_documents(docs_df.limit(0), load_word_tokenizer(), end_id=1).collect()
        == []
    )


def test_packing_is_independent_of_row_order_within_partition(spark, corpus):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet").filter("doc_id < 100")
    input_dfs = docs_df, docs_df.sortWithinPartitions("text")
    baseline_df, reordered_df = (
        pack_documents(df, load_word_tokenizer(), end_id=1) for df in input_dfs
    )
    assert collect_sorted_tuples(baseline_df) == collect_sorted_tuples(reordered_df)

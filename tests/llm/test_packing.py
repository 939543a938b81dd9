import zlib
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakestar.llm.packing import (
    assemble_sequences,
    best_two_fit,
    pack_pieces,
    tokenize_into_pieces,
)
from lakestar.llm.queries import sequence_packing
from tests.llm.samples import make_documents_df, generate_corpus


def fill_by_brute_force(lengths, capacity):
    """Return the next sequence's length after greedy packing and the best swap of its last piece for two others."""
    selected, remaining = [], []
    for length in sorted(lengths, reverse=True):
        (selected if sum(selected) + length <= capacity else remaining).append(length)
    swap_totals = (
        sum(selected[:-1]) + sum(pair)
        for pair in combinations(remaining, 2)
        if len(selected) > 1
    )
    return max([sum(selected), *(total for total in swap_totals if total <= capacity)])


def assert_gapless(pieces, capacity):
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        *offsets, end = accumulate(sequence["length"], initial=0)
        assert sequence["offset"].tolist() == offsets and end <= capacity


def test_best_two_fit_uses_fewer_sequences_than_greedy_packing():
    assert list(best_two_fit(np.array([4, 4, 3, 3, 3, 3]), 10)) == [
        [4, 3, 3],
        [4, 3, 3],
    ]


@given(st.lists(st.integers(1, 30), min_size=1, max_size=40))
def test_sequence_lengths_match_brute_force(lengths):
    for sequence in best_two_fit(np.array(lengths), 30):
        assert sum(sequence) == fill_by_brute_force(lengths, 30)
        for length in sequence:
            lengths.remove(length)
    assert not lengths


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 10"):
        list(best_two_fit(np.array([3, 11]), 10))


def test_packed_documents_round_trip_across_multiple_pools(
    spark, vocabulary, tokenizer
):
    texts = generate_corpus(5) | {1: " the" * 63, 2: " the" * 64, 3: " the" * 127}
    packed_df = pack_pieces(
        tokenize_into_pieces(make_documents_df(spark, texts), vocabulary, 64),
        64,
        pool_pieces=100,
    )
    pieces = packed_df.toPandas()
    assert_gapless(pieces, 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    for doc_id, text in texts.items():
        doc_pieces = pieces[pieces.doc_id == doc_id].sort_values("piece")
        unpacked = [
            sequences[row.sequence_id][row.offset : row.offset + row.length]
            for row in doc_pieces.itertuples()
        ]
        assert np.concatenate(unpacked).tolist() == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
        assert (
            doc_pieces["piece"].tolist() == list(range(len(doc_pieces)))
            and (doc_pieces["length"].iloc[1:] == 64).all()
        )
        assert (
            doc_pieces["start"].tolist()
            == list(accumulate(doc_pieces["length"], initial=0))[:-1]
        )


def test_sequence_packing_covers_all_tokens_with_near_minimal_sequence_count(
    spark, city, stored_texts, tokenizer
):
    pieces = sequence_packing(spark, city).toPandas()
    assert_gapless(pieces, 2048)
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in stored_texts.items()
    }
    assert pieces.groupby("doc_id")["length"].sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in token_ids.items()
    }
    for row in pieces.itertuples():
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
    assert pieces["sequence_id"].nunique() <= 1.005 * pieces["length"].sum() / 2048 + 1

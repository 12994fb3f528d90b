import itertools
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quotemill.llm import queries
from quotemill.llm.packing import (
    TOKEN_ID_DTYPE,
    pack_best_fit,
    pack_pieces,
    assemble_sequences,
    tokenize_into_pieces,
)
from quotemill.llm.tables import read_table, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_text,
    with_clashing_columns,
)


def reference_token_ids(tokenizer_name, texts):
    encodings = Tokenizer.from_file(get_tokenizer_path(tokenizer_name)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


def count_gapless_sequences(packed, capacity):
    pieces_by_sequence = defaultdict(list)
    for row in packed:
        pieces_by_sequence[row.sequence_id].append((row.offset, row.length or 0))
    for pieces in pieces_by_sequence.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            offsets == (0, *itertools.accumulate(lengths[:-1]))
            and sum(lengths) <= capacity
        )
    return len(pieces_by_sequence)


def test_best_fit_selects_tightest_bin():
    bins, offsets = pack_best_fit([6, 8, 2, 4, 1], 10)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 1, 0, 4], [0, 0, 8, 6, 0])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(spark, name):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        "a " * 63,
        "a " * 64,
        *(generate_text(rng, count) for count in range(60)),
    ]
    pieces = tokenize_into_pieces(
        with_clashing_columns(make_corpus_df(spark, texts), "ids"),
        get_tokenizer_path(name),
        64,
        end_id=1,
    )
    actual = defaultdict(dict)
    for sequence in assemble_sequences(pack_pieces(pieces, 64)).collect():
        for doc_id, piece, offset, length in sequence.pieces:
            actual[doc_id][piece] = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE)[
                offset : offset + length
            ].tolist()
    assert actual == {
        doc_id: {
            start // 64: token_ids[start : start + 64]
            for start in range(0, len(token_ids), 64)
        }
        for doc_id, token_ids in enumerate(reference_token_ids(name, texts))
    }


@pytest.mark.usefixtures("as_if_large")
def test_multilevel_packing_with_small_groups_is_near_optimal(spark):
    rng = random.Random(1)
    lengths = [min(1000, math.ceil(rng.expovariate(1 / 150))) for _ in range(6000)]
    packed = pack_pieces(
        spark.createDataFrame(enumerate(lengths), "id int, length int"),
        1000,
        0.99,
        60,
        4,
    ).collect()
    assert sorted((row.id, row.length) for row in packed) == list(enumerate(lengths))
    assert count_gapless_sequences(packed, 1000) <= 1.01 * sum(lengths) / 1000


def test_preserves_unpackable_duplicate_and_null_rows_with_all_columns(spark):
    pieces = with_clashing_columns(
        spark.createDataFrame(
            [(None, 6)] * 200 + [(1, None)], "doc_id int, length int"
        ),
        "item",
    )
    packed = pack_pieces(pieces, 10, group_size=20, fan_in=4).collect()
    assert Counter(row[:-2] for row in packed) == Counter(
        row[:] for row in pieces.collect()
    )
    assert count_gapless_sequences(packed, 10) == 200


def test_rejects_oversized_piece(spark):
    with pytest.raises(Exception, match="0 to 10 tokens"):
        pack_pieces(spark.createDataFrame([(11,)], "length int"), 10)


def test_query_matches_reference_token_ids_and_packs_near_optimally(spark, given):
    doc_ids, texts = zip(
        *read_table(spark, given, "documents").select("doc_id", "text").collect()
    )
    expected = {
        (doc_id, start // 4096, start, len(piece), zlib.crc32(piece.tobytes()))
        for doc_id, token_ids in zip(
            doc_ids, reference_token_ids("word_bpe_49k.json", texts)
        )
        for start in range(0, len(token_ids), 4096)
        for piece in [np.array(token_ids[start : start + 4096], "<u4")]
    }
    packed = queries.sequence_packing(spark, given).collect()
    assert sorted(row[:5] for row in packed) == sorted(expected)
    assert (
        count_gapless_sequences(packed, 4096)
        <= math.ceil(sum(row.length for row in packed) / 4096) + 1
    )


def test_handles_empty_input_and_duplicate_documents(spark):
    empty_df, duplicates_df = (
        queries.build_standard_pieces(make_corpus_df(spark, ["a"] * len(ids), ids))
        for ids in ([], [5, 5, None])
    )
    assert pack_pieces(empty_df, 10).collect() == []
    assert sorted(row.offset for row in pack_pieces(duplicates_df, 10).collect()) == [
        0,
        2,
        4,
    ]

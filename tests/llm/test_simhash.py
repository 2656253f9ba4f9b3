import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from marketlens.llm.anchors import build_covering_code, find_near_duplicate_edges
from marketlens.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    fingerprint,
    near_copies,
)
from marketlens.session import configured
from marketlens.sources.scratch import Scratch
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    generate_long_text,
    with_clashing_columns,
)
from tests.support import (
    NO_BROADCAST_CONF,
    reference_connected_components,
    sort_rows,
    collect_sorted,
)


def reference_simhash(text: str | None, width: int = 3) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1)) if words else []
    hashes = np.array(
        [
            xxh64_intdigest(b" ".join(words[start : start + width]), 42)
            for start in starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_near_pairs(
    fingerprints: dict[int, int], max_distance: int
) -> list[tuple[int, int]]:
    keys = np.array(list(fingerprints))
    hashes = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    neighbor_lists = (
        keys[np.bitwise_count(hashes ^ query_hash) <= max_distance].tolist()
        for query_hash in hashes
    )
    return [
        (key, neighbor)
        for key, neighbors in zip(fingerprints, neighbor_lists)
        for neighbor in neighbors
        if key < neighbor
    ]


def test_sample_near_duplicates_match_brute_force(spark, samples):
    source = samples / "sf0.1"
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_table_rows(source, "documents")
    }
    components = reference_connected_components(brute_force_near_pairs(fingerprints, 3))
    expected = sort_rows(
        (doc_id, f"{simhash:016x}", components.get(doc_id, doc_id))
        for doc_id, simhash in fingerprints.items()
    )
    assert (
        collect_sorted(
            near_copies(spark, str(source)), "doc_id", "fingerprint", "component_id"
        )
        == expected
    )
    assert any(
        fingerprints[doc_id] != fingerprints[component_id]
        for doc_id, component_id in components.items()
    )


@pytest.mark.parametrize("width", [1, 3])
def test_fingerprints_match_reference_on_edge_cases(spark, width):
    texts = [*EDGE_CASE_TEXTS, "a b c d", "a a a a a b", generate_long_text()]
    actual = collect_sorted(
        documents(spark, texts).select("doc_id", fingerprint("text", width))
    )
    assert [simhash % 2**64 for _, simhash in actual] == [
        reference_simhash(text, width) for text in texts
    ]


@pytest.mark.parametrize("width", [4, 7, 10])
def test_covering_code_has_radius_one_and_probes_all_anchors_within_two_bits(width):
    parity_masks, flip_masks = build_covering_code(width)

    def syndrome(value: int) -> int:
        return sum(
            (value & mask).bit_count() % 2 << bit
            for bit, mask in enumerate(parity_masks)
        )

    codewords = [value for value in range(1 << width) if syndrome(value) == 0]
    for value in range(1 << width):
        primary_anchor, *probe_anchors = (
            value ^ flip_mask for flip_mask in flip_masks[syndrome(value)]
        )
        assert (primary_anchor ^ value).bit_count() <= 1
        assert sorted([primary_anchor, *probe_anchors]) == [
            anchor for anchor in codewords if (anchor ^ value).bit_count() <= 2
        ]


@pytest.mark.parametrize(
    "distance, tile_side", [(1, 2048), (3, 2048), (3, 8), (6, 2048)]
)
def test_components_match_brute_force_on_chains_and_dense_clusters(
    spark, distance, tile_side
):
    rng = random.Random(distance)

    def flip_bits(value: int, num_bits: int, positions: range = range(64)) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    values = [rng.getrandbits(64) for _ in range(100)]
    for _ in range(600):
        values.append(
            flip_bits(rng.choice(values), rng.choice([distance, distance + 1]))
        )
    values += [flip_bits(values[0], 5, range(40, 64)) for _ in range(300)]
    fingerprints = {value - 2**63: value - 2**63 for value in values}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    with configured(spark, NO_BROADCAST_CONF | small_batch_conf), Scratch(
        spark
    ) as scratch:
        edges = collect_sorted(
            find_near_duplicate_edges(fingerprints_df, distance, scratch, tile_side)
        )
    assert reference_connected_components(edges) == reference_connected_components(
        brute_force_near_pairs(fingerprints, distance)
    )


def test_dense_cluster_yields_far_fewer_edges_than_near_pairs(spark):
    with Scratch(spark) as scratch:
        edges = collect_sorted(
            find_near_duplicate_edges(spark.range(4096).toDF("fingerprint"), 3, scratch)
        )
    # Each fingerprint has 298 neighbors within Hamming distance 3.
    assert (
        set(reference_connected_components(edges).items())
        == {(value, 0) for value in range(4096)}
        and len(edges) < 4096 * 30
    )


def test_deduplication_keeps_one_row_per_component_on_edge_cases(spark):
    text = generate_text(1, 3000)
    texts = [
        text,
        text.upper() + " more",
        text,
        generate_text(2),
        generate_text(2),
        generate_text(3),
        None,
        " ",
    ]
    docs_df = with_clashing_columns(
        documents(spark, texts, [5, 3, None, 6, 6, None, 8, 7])
    )
    with configured(spark, NO_BROADCAST_CONF):
        assert collect_sorted(
            find_near_duplicates(docs_df), "component_id", "doc_id", "kept"
        ) == [
            (None, None, True),
            (3, None, False),
            (3, 3, True),
            (3, 5, False),
            (6, 6, False),
            (6, 6, True),
            (7, 7, True),
            (7, 8, False),
        ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (None, generate_text(3)),
        (3, texts[1]),
        (6, generate_text(2)),
        (7, " "),
    ]


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()

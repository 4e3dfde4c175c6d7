import hashlib
import random
from itertools import batched

import pytest
from pyspark.sql import functions as F

from aftertaste.llm import merkle, queries
from aftertaste.llm.merkle import (
    Manifest,
    build_manifest,
    root_from_proof,
    leaf_digest,
    proof_digest,
    build_proofs,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_rows, remainder
from tests.support import assert_same_rows, create_df, collect_rows


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_hash(*fields) -> str:
    return sha256_hex(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def reference_merkle_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each node's inclusion proof, as (left, right) sibling hashes per level."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        sibling_groups = list(batched(nodes, arity))
        for proof, (parent, offset) in zip(
            proofs, (divmod(position, arity) for position in positions)
        ):
            proof.append(
                (
                    "".join(sibling_groups[parent][:offset]),
                    "".join(sibling_groups[parent][offset + 1 :]),
                )
            )
        nodes, positions = [sha256_hex(*siblings) for siblings in sibling_groups], [
            position // arity for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], arity: int) -> list[tuple]:
    """Return (id, leaf, subroot, root, proof) for each (group, id, leaf) input row."""
    groups = sorted(
        {row[0] for row in rows},
        key=lambda group: (group is not None, (group or "").encode()),
    )
    rows = sorted(rows, key=lambda row: (row[1] is not None, row[1] or 0, row[2]))
    members_by_group = [
        [row[1:] for row in rows if row[0] == group] for group in groups
    ]
    subtrees = [
        reference_merkle_tree([leaf for _, leaf in members], arity)
        for members in members_by_group
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (*member, subroot, root, proof + subroot_proof)
        for members, (subroot, proofs), subroot_proof in zip(
            members_by_group, subtrees, subroot_proofs
        )
        for member, proof in zip(members, proofs)
    ]


def test_sample_data_with_edge_cases_matches_reference_tree(spark, odd_dir):
    rows_by_id = {row["doc_id"]: row for row in read_rows(odd_dir)}

    def hash_document(doc_id: int, n_chars_delta: int = 0) -> str:
        row = rows_by_id[doc_id]
        n_chars = None if row["n_chars"] is None else row["n_chars"] + n_chars_delta
        return leaf_hash(doc_id, row["source"], row["lang"], n_chars, row["text"])

    expected = []
    for doc_id, *digests, root, proof in reference_manifest(
        [(row["lang"], i, hash_document(i)) for i, row in rows_by_id.items()], 2
    ):
        computed_root = hash_document(doc_id, int(remainder(doc_id, 7) == 0))
        for left, right in proof:
            computed_root = sha256_hex(left, computed_root, right)
        expected.append(
            (
                doc_id,
                *digests,
                root,
                sha256_hex(*map("".join, proof)),
                computed_root,
                computed_root == root,
            )
        )
    assert 0.05 < sum(not verified for *_, verified in expected) / len(expected) < 0.25
    assert_same_rows(queries.manifest_proofs(spark, odd_dir), expected)


@pytest.mark.parametrize(("arity", "page_nodes"), [(2, 4), (3, 9)])
def test_multi_tier_trees_with_duplicate_rows_and_ids(
    spark, many_partitions, monkeypatch, arity, page_nodes
):
    monkeypatch.setattr(merkle, "PAGE_NODES", page_nodes)
    rng = random.Random(1)
    group_sizes = [1, 2, 3, 4, 5, 9, 10, 16, 17, 28]
    rows = [
        (rng.choice([None, *range(-5, 20)]), rng.choice(EDGE_CASE_TEXTS), f"g{n}")
        for n in group_sizes
        for _ in range(n)
    ]
    rows += [(7, "again", None)] * 40
    manifest = build_manifest(
        documents(spark, rows), leaf_digest("doc_id", "text"), arity=arity
    )
    proofs_df = build_proofs(manifest, manifest.leaves)
    result_df = proofs_df.select(
        "doc_id",
        "leaf",
        "subroot",
        root_from_proof("leaf", "proof"),
        proof_digest("proof"),
    )
    expected = reference_manifest(
        [(group, i, leaf_hash(i, text)) for i, text, group in rows], arity
    )
    assert_same_rows(
        result_df,
        [(*row, sha256_hex(*map("".join, proof))) for *row, proof in expected],
    )
    assert manifest.root == expected[0][3]


def test_stored_manifest_returns_proofs_only_for_existing_leaves(spark, tmp_path):
    rows = [(i, f"text {i}", "many" if i else None) for i in range(300)]
    build_manifest(documents(spark, rows), leaf_digest("text")).write(
        str(tmp_path / "manifest")
    )
    manifest = Manifest.read(spark, str(tmp_path / "manifest"))
    missing_keys = [
        ("many", 299),
        ("many", -1),
        ("many", 1 << 40),
        (None, 1),
        ("other", 0),
        ("many", None),
    ]
    requests_df = create_df(
        spark,
        "group string, rank long",
        [("many", 298), ("many", 298), (None, 0), *missing_keys],
    )
    proofs_df = build_proofs(manifest, requests_df).select(
        "leaf", F.size("proof"), root_from_proof("leaf", "proof")
    )
    assert_same_rows(
        proofs_df,
        [
            (leaf_hash("text 299"), 10, manifest.root),
            (leaf_hash("text 0"), 1, manifest.root),
        ],
    )


@pytest.mark.parametrize(
    ("rows", "root"),
    [([], None), ([(1, None)], leaf_hash(None))],
    ids=["no rows", "one row"],
)
def test_empty_and_single_row_manifests(spark, rows, root):
    manifest = build_manifest(documents(spark, rows), leaf_digest("text"))
    assert manifest.root == root
    assert collect_rows(
        build_proofs(manifest, manifest.leaves).select("subroot", "proof")
    ) == [(root, [])] * len(rows)

"""An in-memory, bottom-up reference Merkle tree for verifying the manifest."""

import hashlib
from itertools import batched, groupby

from acuity.llm.manifest import LEAF_FIELDS


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row):
    return digest(
        *(
            "-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}"
            for name in LEAF_FIELDS
        )
    )


def compute_root_from_proof(node_hash, proof):
    for step in proof:
        node_hash = digest(
            *step["siblings"][: step["position"]],
            node_hash,
            *step["siblings"][step["position"] :],
        )
    return node_hash


def build_reference_proofs(rows):
    """Yield each row in leaf order, paired with a dict of its `leaf`, `subroot`, `root` and `proof`."""

    def sort_key(row):
        source, doc_id = row["source"], row["doc_id"]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id,
            compute_leaf_hash(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row["source"])
    ]
    subtrees = [
        _build_tree([compute_leaf_hash(row) for row in group])
        for group in source_groups
    ]
    root, subroot_proofs = _build_tree([subroot for subroot, _ in subtrees])
    for group, (subroot, proofs), subroot_proof in zip(
        source_groups, subtrees, subroot_proofs
    ):
        for row, proof in zip(group, proofs):
            yield row, {
                "leaf": compute_leaf_hash(row),
                "subroot": subroot,
                "root": root,
                "proof": proof + subroot_proof,
            }


def _build_tree(nodes):
    proofs = [[] for _ in nodes]
    while len(nodes) > 1:
        groups = list(batched(nodes, 16))
        for leaf_index, proof in enumerate(proofs):
            group, position = divmod(leaf_index // 16 ** len(proof), 16)
            siblings = [
                node for index, node in enumerate(groups[group]) if index != position
            ]
            proof.append({"position": position, "siblings": siblings})
        nodes = [digest(*group) for group in groups]
    return nodes[0], proofs

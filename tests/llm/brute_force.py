"""Brute-force Python reference implementations of the operators, for lists of (doc_id, text, ...) rows."""

import hashlib
import math
import re
from collections import defaultdict

import numpy as np
import xxhash


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def cluster_by_hamming_distance(fingerprints, max_distance):
    """Link fingerprints within ``max_distance`` bits and return the connected components as a set of frozensets."""
    unvisited, components = set(fingerprints), set()
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbors = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component += neighbors
        components.add(frozenset(component))
    return components


def near_duplicate_groups(rows):
    fingerprints = [(row[0], simhash(row[1])) for row in rows]
    canonical_ids = {}
    for group in cluster_by_hamming_distance((value for _, value in fingerprints), 4):
        ids = [
            doc_id
            for doc_id, value in fingerprints
            if value in group and doc_id is not None
        ]
        canonical_ids |= dict.fromkeys(group, min(ids, default=None))
    return [
        (doc_id, f"{value:016x}", canonical_ids[value])
        for doc_id, value in fingerprints
    ]


def find_repeated_passages(rows, length):
    """Yield (doc_id, n_bytes, spans, kept) per row, removing passages that also occur under a lower doc_id."""
    docs = [
        (row[0], math.inf if row[0] is None else row[0], (row[1] or "").encode())
        for row in rows
    ]
    min_rank = {}
    for _, rank, data in sorted(docs, key=lambda doc: doc[1], reverse=True):
        min_rank.update(
            (data[start : start + length], rank)
            for start in range(len(data) - length + 1)
        )
    for doc_id, rank, data in docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if min_rank[data[start : start + length]] < rank:
                removal_mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def compute_contamination(rows, items, window=10):
    """Yield (doc_id, n_words, n_hit, items, contaminated) per row, based on n-gram overlap with benchmark items."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(
                "" if item_id is None else str(item_id)
            )
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text, *_ in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids
        ), bool(matched_positions)


def find_pii_spans(text):
    """Return PII spans as (kind, start, end), ordered by start offset and then by pattern order."""

    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(digits):
        return (
            sum(digits[::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])
        ) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda s: max(map(int, s.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda s: 14 <= len(extract_digits(s)) <= 19
            and passes_luhn(extract_digits(s)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda s: 10 <= len(extract_digits(s)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_mix_targets(sizes, total_share=1.5, max_repeats=2):
    """Return the target size of each source, cycling through the weights 3, 1, 2 in source name order."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[index % 3] for index, name in enumerate(names)}
    targets = {}
    while weights:
        scale = (total_share * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name
            for name, weight in weights.items()
            if weight * scale > max_repeats * sizes[name]
        ]
        if not capped_sources:
            return targets | {name: weight * scale for name, weight in weights.items()}
        for name in capped_sources:
            targets[name] = max_repeats * sizes[name]
            del weights[name]
    return targets

"""Brute-force reference implementations of the corpus operators, written from their definitions."""

import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def index_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def windows(words: list[str], width: int) -> list[tuple]:
    """Return all n-grams of ``width`` words. Shorter input gives one n-gram, empty input none."""
    starts = range(max(1, len(words) - width + 1)) if words else []
    return [tuple(words[start : start + width]) for start in starts]


def contamination(texts: list, items: list[tuple]) -> list[tuple[int, int, list]]:
    """Return each text's word count, count of words in benchmark n-grams and matched item ids."""
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in windows(index_words(text), 10):
            items_by_ngram[ngram].add(item_id)
    lengths = set(map(len, items_by_ngram))
    results = []
    for words in map(index_words, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in items_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= items_by_ngram[ngram]
        results.append(
            (len(words), len(matched_positions), sorted(matched_ids - {None}))
        )
    return results


def find_sloppy_matches(
    words: list[str], ngram: tuple, slop: int
) -> list[tuple[int, int, int]]:
    """Return (start, inclusive end, gaps) for the shortest match at each start position."""
    matches = []
    for start in (pos for pos, word in enumerate(words) if word == ngram[0]):
        for gaps in range(slop + 1):
            span = iter(words[start : start + len(ngram) + gaps])
            if all(word in span for word in ngram):
                matches.append((start, start + len(ngram) + gaps - 1, gaps))
                break
    return matches


def base_measures(text: str | None) -> dict:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = windows(words, 5) if len(words) >= 5 else []
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    }


def jensen_shannon(counts: list[int], reference: list[float]) -> float:
    def entropy(probabilities):
        return -sum(p * math.log2(p) for p in probabilities if p)

    observed = [count / sum(counts) for count in counts]
    mixture = [(p + q) / 2 for p, q in zip(observed, reference, strict=True)]
    return math.sqrt(
        max(0, entropy(mixture) - (entropy(observed) + entropy(reference)) / 2)
    )


def shingle_set(text: str | None, width: int = 5) -> frozenset:
    return frozenset(
        windows(split_on_whitespace((text or "").translate(_LOWER)), width)
    )


def connected_component_labels(n_nodes: int, edges) -> list[int]:
    parent = list(range(n_nodes))

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return [find_root(node) for node in range(n_nodes)]


def jaccard_groups(
    rows: list[tuple], threshold: str = "0.8", width: int = 5
) -> list[tuple]:
    """Return each row's id, shingle count and the minimum id in its connected component.

    Compares every pair of rows that share a shingle.
    """
    sets = [shingle_set(text, width) for _, text in rows]
    inverted_index = defaultdict(list)
    for row_index, shingles in enumerate(sets):
        for shingle in shingles:
            inverted_index[shingle].append(row_index)
    posting_lists = set(map(tuple, inverted_index.values()))
    candidate_pairs = {
        pair for postings in posting_lists for pair in combinations(postings, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if (n := len(sets[a] & sets[b]))
        >= Fraction(threshold) * (len(sets[a]) + len(sets[b]) - n)
    ]
    roots = connected_component_labels(len(rows), edges)
    ids_by_root = defaultdict(list)
    for root, (doc_id, _) in zip(roots, rows, strict=True):
        ids_by_root[root] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, len(shingles), min(ids_by_root[root], default=None))
        for (doc_id, _), shingles, root in zip(rows, sets, roots, strict=True)
    ]

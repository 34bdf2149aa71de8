"""Unoptimized reference implementations of the corpus operators in plain Python."""

import re
from collections import defaultdict
from itertools import combinations


def clean_rows(rows):
    """Drop rows with a null id and replace null texts with empty strings."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def lower_ascii(text):
    return text.encode().lower().decode()


def shingles(words, shingle_size):
    return {
        tuple(words[i : i + shingle_size]) for i in range(len(words) - shingle_size + 1)
    }


def near_duplicate_groups(rows, shingle_size, min_jaccard_percent=80):
    doc_shingles = []
    for doc_id, text in clean_rows(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
        doc_shingles.append(
            (doc_id, shingles(words, min(shingle_size, len(words))) if words else set())
        )
    parent = {doc_id: doc_id for doc_id, _ in doc_shingles}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for (left_id, left), (right_id, right) in combinations(doc_shingles, 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= min_jaccard_percent * (
            len(left) + len(right) - overlap
        ):
            min_root, max_root = sorted((find_root(left_id), find_root(right_id)))
            parent[max_root] = min_root
    return [
        (doc_id, len(shingle_set), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, shingle_set in doc_shingles
    ]


def deduped_lines(rows, min_documents=2, min_chars=10):
    def normalize(line):
        return lower_ascii(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in clean_rows(rows):
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    first_doc_by_line = {
        line: min(doc_ids)
        for line, doc_ids in doc_ids_by_line.items()
        if len(line) >= min_chars and len(doc_ids) >= min_documents
    }
    result = []
    for doc_id, text in clean_rows(rows):
        lines = text.split("\n")
        kept_lines = [
            line
            for line in lines
            if first_doc_by_line.get(normalize(line), doc_id) == doc_id
        ]
        result.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return result


def without_repeated_passages(rows, window_size=50):
    encoded_docs = sorted((doc_id, text.encode()) for doc_id, text in clean_rows(rows))
    first_doc_by_window, result = {}, []
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if (
                first_doc_by_window.setdefault(data[i : i + window_size], doc_id)
                < doc_id
            ):
                duplicate_mask[i : i + window_size] = b"\1" * window_size
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        result.append((doc_id, len(data), spans, kept_bytes))
    return result


def find_contained_items(rows, items, shingle_size, min_containment):
    def shingle_text(text):
        return shingles(re.findall(r"[^\W_]+", text.lower()), shingle_size)

    item_shingles = [
        (item_id, shingle_text(text)) for item_id, text in clean_rows(items)
    ]
    doc_shingles = [(doc_id, shingle_text(text)) for doc_id, text in clean_rows(rows)]
    max_containment = {}
    for doc_id, document in doc_shingles:
        for item_id, item in item_shingles:
            if (
                item
                and (containment := len(item & document) / len(item)) >= min_containment
            ):
                max_containment[doc_id, item_id] = max(
                    containment, max_containment.get((doc_id, item_id), 0)
                )
    return [(*pair, containment) for pair, containment in max_containment.items()]

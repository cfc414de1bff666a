"""Brute-force reference implementations of the operators. Documents are (id, text) pairs."""

import hashlib
import re
from collections import Counter

import xxhash

from gustline.llm.documents import WORD_PATTERN


def words(text):
    return re.findall(WORD_PATTERN, text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def simhash(text, width=3):
    tokens = words(ascii_lower(text))
    shingles = windows(tokens, min(width, len(tokens))) if tokens else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_groups(fingerprints, max_distance=3):
    """Return the connected components formed by linking fingerprints within `max_distance` bits."""
    groups, unvisited = set(), set(fingerprints)
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbors = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            group += neighbors
        groups.add(frozenset(group))
    return groups


def simhash_groups(docs):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in docs]
    rows = []
    for group in hamming_groups(value for _, value in fingerprints):
        members = [(doc_id, value) for doc_id, value in fingerprints if value in group]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        rows += [(doc_id, f"{value:016x}", component_id) for doc_id, value in members]
    return rows


def quality_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = windows(tokens, 5)
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def base_secrets(text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = [
        ("assign", re.compile(assign_pattern, re.I | re.A), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    findings = sorted(
        (match.start(), detector_index, kind, match.end())
        for detector_index, (kind, pattern, group, min_length) in enumerate(detectors)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    counts = Counter(detector_index for _, detector_index, _, _ in findings)
    spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in findings)
    return counts[0], counts[1], counts[2], sha256(spans)


def deduplicated_words(docs, width=50):
    """Return each document's words, excluding n-grams that also occur under a smaller doc id."""
    min_id_by_ngram = {}
    for doc_id, text in docs:
        if doc_id is not None:
            for ngram in windows(words(text), width):
                min_id_by_ngram[ngram] = min(min_id_by_ngram.get(ngram, doc_id), doc_id)
    results = []
    for doc_id, text in docs:
        tokens = words(text)
        indexed_ngrams = enumerate(windows(tokens, width) if doc_id is not None else [])
        removed_positions = {
            start + k
            for start, ngram in indexed_ngrams
            if min_id_by_ngram[ngram] < doc_id
            for k in range(width)
        }
        results.append(
            [word for i, word in enumerate(tokens) if i not in removed_positions]
        )
    return results


def contamination(docs, items, width=10):
    """Return (id, word count, matched word count, sorted benchmark item ids) per document."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram = {}
    for item_id, text in items:
        if tokens := tokenize(text):
            for ngram in windows(tokens, min(width, len(tokens))):
                item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    rows = []
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in docs:
        tokens = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start, ngram in enumerate(windows(tokens, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        rows.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                tuple(sorted(matched_item_ids - {None})),
            )
        )
    return rows


def deduplicated_lines(docs, min_lines=1):
    """Return (id, removed line count, remaining text) for documents given in precedence order."""
    seen, results = set(), {}
    for doc_id, text in dict.fromkeys(docs):
        lines, removed_indices = (text or "").split("\n"), set()
        nonblank_indices = [
            i for i, line in enumerate(lines) if words(line) and doc_id is not None
        ]
        # These two window sizes cover every longer run, including its interior blank lines.
        for run in (
            *windows(nonblank_indices, min_lines),
            *windows(nonblank_indices, min_lines + 1),
        ):
            content = tuple(lines[i] for i in run)
            if content in seen:
                removed_indices.update(range(run[0], run[-1] + 1))
            seen.add(content)
        remaining_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = doc_id, len(removed_indices), text and remaining_text
    return [results[doc] for doc in docs]

"""Simple Python reference implementations of the operators."""

import hashlib
import re
from collections import Counter

import xxhash


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def listed(spans: list[tuple]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(text: str | None) -> list[tuple]:
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(digits):
        return (
            sum(digits[-1::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    candidates = (
        (kind, is_valid, match)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, is_valid, match in candidates
        if is_valid(match[0])
    ]


def secrets(text: str | None) -> list[tuple]:
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    spans = []
    for kind, (pattern, group, min_length) in rules.items():
        spans += [
            (kind, *match.span())
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
    return sorted(spans, key=lambda span: span[1])


def compute_contamination(text: str | None, benchmark_items: list[tuple]) -> dict:
    def tokenize(raw_text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in benchmark_items:
        n = min(10, len(tokenize(item_text)))
        item_ngrams = set(get_ngrams(tokenize(item_text), n)) - {()}
        for start in (
            start
            for start, ngram in enumerate(get_ngrams(words, n))
            if ngram in item_ngrams
        ):
            matched_positions.update(range(start, start + n))
            matched_ids.add(str(item_id))
    return {
        "n_words": len(words),
        "n_hit": len(matched_positions),
        "item_ids": sorted(matched_ids - {"None"}),
        "contaminated": bool(matched_positions),
    }


def compute_quality_counts(text: str | None) -> dict:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(ngrams := get_ngrams(words, 5))
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": num_repeated_words,
        "base_failed": len(words) < 10 or 100 * num_repeated_words > 20 * len(words),
    }


def simhash(text: str | None) -> int:
    words = split_on_whitespace(ascii_lower(text))
    shingles = get_ngrams(words, min(3, len(words))) if words else []
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels

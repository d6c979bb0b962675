"""Brute-force reference implementations used to verify the library's results."""

import itertools
import math
from collections import Counter, defaultdict
from datetime import datetime
from xml.etree import ElementTree

import regex

from biograft.sources.curated import KNOWN_HEADERS


def terms(text):
    return [word.lower() for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", text or "")]


def is_plain_query(text):
    has_only_words = bool(terms(text)) and bool(
        regex.fullmatch(r"[\p{L}\p{M}\p{N} ]+", text)
    )
    return has_only_words and not {"AND", "OR", "NOT"} & set(text.split(" "))


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def find_within_two_edits(word, vocabulary):
    """Return (distance, term) for each term in ``vocabulary`` within edit distance 2 of ``word``."""
    candidates = (
        term
        for term in vocabulary
        if abs(len(term) - len(word)) <= 2 and len(set(word) - set(term)) <= 2
    )
    return [
        (distance, term)
        for term in candidates
        if (distance := edit_distance(word, term)) <= 2
    ]


def min_phrase_spread(phrase, tokens):
    """Return the minimum offset spread over all alignments of ``phrase`` in ``tokens``, or infinity if none exist."""
    positions = [
        [pos for pos, token in enumerate(tokens) if token == term] for term in phrase
    ]
    alignments = (
        alignment
        for alignment in itertools.product(*positions)
        if len(set(alignment)) == len(alignment)
    )
    alignment_offsets = (
        [pos - i for i, pos in enumerate(alignment)] for alignment in alignments
    )
    return min(
        (max(offsets) - min(offsets) for offsets in alignment_offsets), default=math.inf
    )


def split_tsv_line(line):
    matches = regex.findall(r'\t(?:"((?:[^"]|"")*)"(?=\t|\Z)|([^\t]*))', "\t" + line)
    return [quoted.replace('""', '"') or unquoted for quoted, unquoted in matches]


def group_lines_by_file(rows):
    lines_by_file = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["line_no"]):
        lines_by_file[row["file_name"]].append(row["line"])
    return lines_by_file


def parse_people_files(rows):
    """Return the file name and known columns for each data line, skipping files without a Name column."""
    people = []
    for file_name, (header, *data_lines) in group_lines_by_file(rows).items():
        for line in data_lines:
            record = dict(
                reversed(list(zip(split_tsv_line(header), split_tsv_line(line))))
            )
            if "Name" in split_tsv_line(header) and line.strip(" \t"):
                people.append(
                    (
                        file_name,
                        *(record.get(column) or None for column in KNOWN_HEADERS),
                    )
                )
    return people


def parse_xml_element(record):
    try:
        return ElementTree.fromstring(record)
    except ElementTree.ParseError:
        return None


def parse_xml_page(file_name, record):
    """Parse an XML dump record into a row, or return None if it is not a well-formed page element."""
    page = parse_xml_element(record)
    if page is None or page.tag != "page":
        return None

    def extract_value(path, convert=str):
        try:
            return convert(page.findtext(path)) if page.findtext(path) else None
        except ValueError:
            return None

    redirect = page.find("redirect")
    return (
        file_name,
        extract_value("id", int),
        extract_value("title"),
        extract_value("ns"),
        None if redirect is None else redirect.get("title") or None,
        extract_value("revision/id", int),
        extract_value(
            "revision/timestamp",
            lambda text: datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ"),
        ),
        extract_value("revision/contributor/username")
        or extract_value("revision/contributor/ip"),
        extract_value("revision/text"),
    )


class BM25Corpus:
    """Per-field BM25 scorer for documents given as ``{doc_id: {field: text}}``."""

    def __init__(self, documents):
        field_tokens = {
            (doc_id, field): terms(text)
            for doc_id, row in documents.items()
            for field, text in row.items()
        }
        self.cells = {key: tokens for key, tokens in field_tokens.items() if tokens}
        self.doc_ids = sorted(documents)
        self.df = Counter(
            (field, term)
            for (_, field), tokens in self.cells.items()
            for term in set(tokens)
        )
        self.lengths = defaultdict(list)
        for (_, field), tokens in self.cells.items():
            self.lengths[field].append(len(tokens))

    @classmethod
    def of_people(cls, rows):
        return cls(
            {
                row["row_id"]: {
                    field: text for field, text in row.items() if field != "row_id"
                }
                for row in rows
            }
        )

    def weight(self, doc_id, field, phrase):
        """Return the BM25 weight of one or more consecutive terms in a document field, or 0 if absent."""
        tokens = self.cells.get((doc_id, field), [])
        tf = sum(
            tokens[start : start + len(phrase)] == phrase
            for start in range(len(tokens))
        )
        if tf == 0:
            return 0.0
        n = len(self.lengths[field])
        total_length = sum(self.lengths[field])
        idf = sum(
            math.log(
                1 + (n - self.df[field, term] + 0.5) / (self.df[field, term] + 0.5)
            )
            for term in phrase
        )
        return idf * tf / (tf + 1.2 * (0.25 + 0.75 * len(tokens) * n / total_length))

    def scores(self, query_terms):
        """Return the summed term weights for each document that contains any of ``query_terms``."""
        scores = defaultdict(float)
        for (doc_id, field), tokens in self.cells.items():
            for term in query_terms:
                if term in tokens:
                    scores[doc_id] += self.weight(doc_id, field, [term])
        return scores


def top_hits(query_id, scores, k=10):
    top_k = sorted((-round(score, 4), doc_id) for doc_id, score in scores.items())[:k]
    return [
        (query_id, rank, doc_id, -neg_score + 0.0)
        for rank, (neg_score, doc_id) in enumerate(top_k, 1)
    ]

"""Detects licence notices in documents using only built-in Spark functions.

Two kinds of match are supported. *Phrases* must match word for word. *Templates* are longer notices that may be
reworded, reordered or filled in: a text block matches if it contains at least ``threshold`` of the template's
distinct words.

Blocks are matched to templates with an exact set-similarity join (Xiao et al., "Efficient similarity joins for near
duplicate detection", 2008). Words are ranked by block frequency across the corpus, rarest first. A matching block must
contain a word from the template's *prefix* of rare words (prefix filter), be long enough (length filter), and have
enough words after the first shared word (positional filter). Only pairs that pass all three filters are intersected.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased. A null text has no
words. Input rows are deduplicated with ``tables.deduplicate_by_doc_id``; other columns are ignored. Texts are never
truncated, and empty input produces an empty result. Frequency ties are broken alphabetically.
"""

import json
import math
import re
import zlib
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import count
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    flatten,
    from_json,
    get,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from velotally.functions.arrays import array_sum, with_pushdown_barrier, with_value
from velotally.llm.tables import (
    deduplicate_by_doc_id,
    create_literal_table,
    store,
    select_text_columns,
)

# Maps each licence phrase to its label.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# (label, text) pairs for the standard one-line notices and opening sentences of common licences.
TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    ("cc-by", "Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl", "Licensed under the GNU General Public License"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "reserved",
        "No part of this publication may be reproduced without the prior written permission",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Templates are embedded in the query plan and their index is broadcast, so their total word count is limited.
MAX_TEMPLATE_WORDS = 200_000

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A block ends at a blank line or a line that ends a sentence, so a line-wrapped notice stays in one block.
BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*\n)"

_WORDS_PER_MAP = 4


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``n_words`` and the matched ``phrases`` and ``notices``, both sorted by position, for each ``doc_id``.

    A phrase is ``(word, label)``, where ``word`` is the zero-based index of its first word. A notice is ``(block,
    template, label, containment)``, with zero-based block and template indexes. Templates without words never match.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    word_sets = [set(_tokenize(text)) for _, text in templates]
    if not 0 < sum(map(len, word_sets)) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"The templates must have between 1 and {MAX_TEMPLATE_WORDS} words."
        )
    vocabulary = sorted(set().union(*word_sets))

    text = translate(coalesce("text", lit("")), ascii_uppercase, ascii_lowercase)
    tokenized = transform(
        split(text, BLOCK_END_PATTERN),
        lambda block: regexp_extract_all(block, lit(WORD_PATTERN), 0),
    )
    blocks = col("blocks")
    # Only template words contribute to an overlap, so scan the texts once and drop all other words before storing.
    scanned = store(
        deduplicate_by_doc_id(select_text_columns(documents))
        .select("doc_id", with_pushdown_barrier(tokenized).alias("blocks"))
        .select(
            "doc_id",
            array_sum(transform(blocks, lambda words: size(words))).alias("n_words"),
            with_value(
                flatten(blocks), lambda words: _find_phrase_positions(words, phrases)
            ).alias("phrases"),
            transform(
                blocks, lambda words: array_distinct(_filter_words(words, vocabulary))
            ).alias("blocks"),
        ),
        "template_words",
    )
    exploded_blocks = scanned.select(
        "doc_id", posexplode("blocks").alias("block", "words")
    )
    label = lit([label for label, _ in templates])[col("template")].alias("label")
    notices = (
        containment_join(exploded_blocks, word_sets, threshold)
        .groupBy("doc_id")
        .agg(
            sort_array(
                collect_list(struct("block", "template", label, "containment"))
            ).alias("notices")
        )
    )
    return scanned.join(notices, "doc_id", "left").select(
        "doc_id", "n_words", "phrases", coalesce("notices", array()).alias("notices")
    )


def containment_join(
    blocks: DataFrame, templates: Sequence[set[str]], threshold: float
) -> DataFrame:
    """Return ``(doc_id, block, template, containment)`` for each pair with containment of at least ``threshold``.

    Each ``words`` array in ``blocks`` must be deduplicated and contain only words that occur in a template.
    """
    # Blocks contain only template words, so the size of this collect is bounded by the template vocabulary.
    frequency = dict(blocks.select(explode("words")).groupBy("col").count().collect())
    words_by_frequency = sorted(
        set().union(*templates), key=lambda word: (frequency.get(word, 0), word)
    )
    word_to_rank = {word: rank for rank, word in enumerate(words_by_frequency)}
    template_ranks = [sorted(map(word_to_rank.get, words)) for words in templates]
    min_overlaps = [
        max(math.ceil(Fraction(str(threshold)) * len(ranks)), 1)
        for ranks in template_ranks
    ]
    prefixes = [
        (rank, template, position)
        for template, ranks in enumerate(template_ranks)
        for position, rank in enumerate(
            ranks[: len(ranks) - min_overlaps[template] + 1]
        )
    ]
    spark = blocks.sparkSession
    prefix_index = create_literal_table(
        spark, prefixes, "rank int, template int, template_place int"
    )
    template_lookup = create_literal_table(
        spark,
        zip(count(), template_ranks, min_overlaps),
        "template int, wanted array<int>, needed int",
    )

    prefix_words = sorted({words_by_frequency[rank] for rank, _, _ in prefixes})
    ranks = sort_array(
        transform("words", lambda word: _lookup_word_id(word, word_to_rank))
    )
    length_filter = size("ranks") >= col("needed")
    max_overlap = least(
        size("ranks") - col("place"), size("wanted") - col("template_place")
    )
    intersection = array_intersect("ranks", "wanted")
    return (
        blocks.where(size(_filter_words(col("words"), prefix_words)) > 0)
        .select("doc_id", "block", with_pushdown_barrier(ranks).alias("ranks"))
        .select("*", posexplode("ranks").alias("place", "rank"))
        .join(broadcast(prefix_index), "rank")
        .join(broadcast(template_lookup), "template")
        .where(length_filter & (max_overlap >= col("needed")))
        .withColumn("common", with_pushdown_barrier(intersection))
        # A pair can join on several prefix words. Keep only the match on the rarest to avoid duplicates.
        .where((size("common") >= col("needed")) & (array_min("common") == col("rank")))
        .select(
            "doc_id",
            "block",
            "template",
            (size("common") / size("wanted")).alias("containment"),
        )
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(
        WORD_PATTERN, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _filter_words(words: Column, vocabulary: list[str]) -> Column:
    return F.filter(words, lambda word: word.isin(vocabulary))


def _lookup_word_id(word: Column, numbers: Mapping[str, int]) -> Column:
    """Look up a word's ID. Spark map lookups are linear scans, so words are bucketed into small maps by CRC32."""
    buckets: list[dict[str, int]] = [
        {} for _ in range(len(numbers) // _WORDS_PER_MAP + 1)
    ]
    for token, word_id in numbers.items():
        buckets[zlib.crc32(token.encode()) % len(buckets)][token] = word_id
    hash_table = from_json(lit(json.dumps(buckets)), "array<map<string, int>>")
    return get(hash_table, (crc32(word.cast("binary")) % len(buckets)).cast("int"))[
        word
    ]


def _find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    """Return the start index and label of every phrase occurrence, sorted by position."""
    empty_matches = array().cast("array<struct<word: bigint, label: string>>")

    def find_matches(phrase: list[str], label: str) -> Column:
        def match_at(_: Column, index: Column) -> Column:
            is_match = reduce(
                and_,
                (
                    get(words, index + offset) == word
                    for offset, word in enumerate(phrase)
                ),
            )
            return when(
                is_match,
                struct(index.cast("bigint").alias("word"), lit(label).alias("label")),
            )

        matches = array_compact(transform(words, match_at))
        return when(array_contains(words, phrase[0]), matches).otherwise(empty_matches)

    phrase_matches = [
        find_matches(_tokenize(phrase), label)
        for phrase, label in phrases.items()
        if _tokenize(phrase)
    ]
    return sort_array(concat(empty_matches, *phrase_matches))

"""Find licence statements in documents and name their family.

A logistic regression over word pairs, trained on the texts below, rates every paragraph. A paragraph
is reported if its family is likely enough, which leaves unknown text out, and if it also repeats
enough of one of the family's templates.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.common import documents

MIN_SCORE = 0.5
#: Least share of a template's word pairs that must be there, or of the paragraph's in the template.
MIN_OVERLAP = 0.6
UNKNOWN = "unknown"
STEPS, RATE, DECAY = 400, 2.0, 1e-4

#: Statements by which works name their licence.
TEMPLATES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "reserved": [
        "All rights reserved.",
        "Copyright. All rights reserved. No part of this publication may be reproduced without written permission.",
    ],
}
#: Sentences that share words with licences but state none.
OTHERS = [
    "He renewed his driver's license under the new rules last week.",
    "The terms of the agreement were published by the foundation in version 3 of the report.",
    "You may not use this entrance without written permission of the owner.",
    "The software is distributed free of charge to any person who asks.",
    "All human rights are universal, and the general public knows it.",
    "This work is dedicated to my parents.",
    "The project was released under the name of its author.",
    "The following conditions are met in most forms of the disease.",
    "A public license office opened at the university of technology.",
    "Without warranties of any kind, the seller may still be liable.",
]


def word_pairs(text: str) -> list[str]:
    """Distinct pairs of neighbouring words, in lower case, with only a-z, 0-9 and dashes kept."""
    words = re.sub(r"[^a-z0-9-]+", " ", text.lower()).split(" ")
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})


def _pairs(text: Column) -> Column:
    """The same as `word_pairs`, for a column."""
    words = F.split(F.regexp_replace(F.lower(text), r"[^a-z0-9-]+", " "), " ")
    return F.array_distinct(F.get(F.transform(F.array(words), lambda x: F.transform(
        F.slice(x, F.lit(1), F.size(x) - 1), lambda word, i: F.concat_ws(" ", word, F.get(x, i + 1))
    )), F.lit(0)))


def train() -> tuple[list[str], list[str], np.ndarray, np.ndarray]:
    """Families, word pairs, their weights (pairs x families) and the families' biases.

    Besides whole templates, halves of them are examples too, so that shortened statements are known.
    """
    families = [UNKNOWN, *TEMPLATES]
    examples = [(0, text) for text in OTHERS]
    for label, texts in enumerate(TEMPLATES.values(), 1):
        for text in texts:
            words = text.split(" ")
            examples += [(label, text), *((label, " ".join(half)) for half in (words[: len(words) // 2], words[len(words) // 2 :]) if len(words) > 12)]
    pairs = sorted({pair for _, text in examples for pair in word_pairs(text)})
    place = {pair: i for i, pair in enumerate(pairs)}
    features, labels = np.zeros((len(examples), len(pairs))), np.zeros((len(examples), len(families)))
    for row, (label, text) in enumerate(examples):
        features[row, [place[pair] for pair in word_pairs(text)]] = 1
        labels[row, label] = 1
    weights, bias = np.zeros((len(pairs), len(families))), np.zeros(len(families))
    bias[0] = 2.0  # text without any known pair is no licence
    for _ in range(STEPS):
        scores = np.exp(features @ weights + bias)
        error = scores / scores.sum(axis=1, keepdims=True) - labels
        weights -= RATE * (features.T @ error / len(examples) + DECAY * weights)
    return families, pairs, weights, bias


def _known_pairs(spark: SparkSession, pairs: list[str], weights: np.ndarray) -> DataFrame:
    """One row per word pair of the training texts: its weights and the templates that have it."""
    templates = [word_pairs(text) for texts in TEMPLATES.values() for text in texts]
    rows = [
        (pair, [float(x) for x in row], [i for i, template in enumerate(templates) if pair in template])
        for pair, row in zip(pairs, weights, strict=True)
    ]
    return spark.createDataFrame(rows, "pair string, weights array<double>, templates array<int>")


def license_paragraphs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per licence paragraph: `key`, `paragraph` (line number from 0), `family`, `score`, `overlap`.

    Paragraphs are the lines of a text. `overlap` is the share of word pairs that the paragraph and the
    family's nearest template have in common, of the one that has fewer. Null and empty texts have no
    paragraphs; rows that share a key should be told apart by another column first.
    """
    families, pairs, weights, bias = train()
    known = _known_pairs(docs.sparkSession, pairs, weights)  # as small as the texts above
    lines = docs.select(F.col(key).alias("id"), F.posexplode(F.split(text, "\n")).alias("paragraph", "line"))
    found = (
        lines.select("id", "paragraph", _pairs(F.col("line")).alias("pairs"))
        .select("id", "paragraph", F.size("pairs").alias("n_pairs"), F.explode("pairs").alias("pair"))
        .join(F.broadcast(known), "pair")
    )
    owner = [label for label, texts in enumerate(TEMPLATES.values(), 1) for _ in texts]
    sizes = [len(word_pairs(text)) for texts in TEMPLATES.values() for text in texts]
    total = [F.sum(F.get("weights", F.lit(i))).alias(f"w{i}") for i in range(len(families))]
    common = [F.count_if(F.array_contains("templates", i)).alias(f"t{i}") for i in range(len(owner))]
    rated = found.groupBy("id", "paragraph", "n_pairs").agg(*total, *common)

    powers = [F.exp(F.col(f"w{i}") + float(bias[i])) for i in range(len(families))]
    rated = rated.withColumn("powers", F.array(*powers))
    best = F.array_max("powers")
    label = F.array_position("powers", F.col("best")).cast("int")
    overlaps = F.greatest(F.lit(0.0), *(
        F.when(F.col("label") == owner[i] + 1, F.col(f"t{i}") / F.least("n_pairs", F.lit(sizes[i])))
        for i in range(len(owner))
    ))
    return (
        rated.withColumn("best", best).withColumn("label", label)
        .select(
            F.col("id").alias(key), "paragraph",
            F.element_at(F.array(*map(F.lit, families)), F.col("label")).alias("family"),
            (F.col("best") / F.aggregate("powers", F.lit(0.0), lambda a, b: a + b)).alias("score"),
            overlaps.alias("overlap"),
        )
        .filter((F.col("family") != UNKNOWN) & (F.col("score") >= MIN_SCORE) & (F.col("overlap") >= MIN_OVERLAP))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence statement in the documents."""
    return license_paragraphs(documents(spark, data_dir))

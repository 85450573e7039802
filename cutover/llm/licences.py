"""Finds licence notices by their sentences."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.llm.common import documents

# Sentences of public licence notices, by identifier.
SENTENCES = {
    "mit-name": "Released under the MIT License.",
    "mit-name-2": "Licensed under the MIT License.",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "mit-notice": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software."
    ),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:"
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer."
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution."
    ),
    "bsd-endorse": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."
    ),
    "bsd-as-is": (
        "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties, "
        "including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are "
        "disclaimed."
    ),
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "apache-name": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-comply": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "gpl3-name": "This work is licensed under the GNU General Public License, version 3.",
    "gpl2-name": "This work is licensed under the GNU General Public License, version 2.",
    "gpl-free": "This program is free software:",
    "gpl3-grant": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
        "Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "gpl2-grant": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
        "Software Foundation; either version 2 of the License, or (at your option) any later version."
    ),
    "mpl-grant": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "gpl2-grant-2": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by "
        "the Free Software Foundation."
    ),
    "lgpl-free": "This library is free software;",
    "lgpl21-grant": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the "
        "Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."
    ),
    "lgpl3-grant": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the "
        "Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "agpl3-grant": (
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the "
        "Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "spdx": "SPDX-License-Identifier:",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "cc-by-nd": "Licensed under CC BY-ND 4.0.",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
}

# Parts of sentences, in plain words, that name the work or its owners, and the words that stand for all such names.
NAMES = [
    (r"\bthis (?:[^ \n]+[ \n]+){1,6}?is[ \n]+((?:released|licensed)[ \n]+under[ \n]+the[ \n]+mit[ \n]+license)\b", "$1"),
    (r"\bneither[ \n]+the[ \n]+names?[ \n]+of[ \n]+(?:[^ \n]+[ \n]+){1,16}?nor[ \n]+the[ \n]+names[ \n]+of[ \n]+(?:its|their)[ \n]+contributors\b",
     "neither the name of the copyright holder nor the names of its contributors"),
    (r"\bthis[ \n]+software[ \n]+is[ \n]+provided[ \n]+by[ \n]+(?:[^ \n]+[ \n]+){1,16}?as[ \n]+is[ \n]+and\b",
     "this software is provided by the copyright holders and contributors as is and"),
]

# Licences and the sentences, in order, that state them. Other known sentences must not stand between.
RULES = [
    ("MIT", ["mit-name"]),
    ("MIT", ["mit-name-2"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-as-is"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse", "bsd-as-is"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-name"]),
    ("Apache-2.0", ["apache-grant", "apache-comply"]),
    ("GPL-3.0", ["gpl3-name"]),
    ("GPL-2.0", ["gpl2-name"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl3-grant"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl2-grant"]),
    ("GPL-2.0", ["gpl-free", "gpl2-grant-2"]),
    ("LGPL-2.1-or-later", ["lgpl-free", "lgpl21-grant"]),
    ("LGPL-3.0-or-later", ["lgpl-free", "lgpl3-grant"]),
    ("LGPL-3.0-or-later", ["gpl-free", "lgpl3-grant"]),
    ("AGPL-3.0-or-later", ["gpl-free", "agpl3-grant"]),
    ("Unlicense", ["unlicense"]),
    ("MPL-2.0", ["mpl-grant"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-ND-4.0", ["cc-by-nd"]),
    ("CC0-1.0", ["cc0"]),
]


# Any licence may be named by its identifier alone.
_NAMED = dict.fromkeys(licence for licence, _ in RULES)
SENTENCES |= {f"id-{licence}": licence for licence in _NAMED}
RULES += [(licence, ["spdx", f"id-{licence}"]) for licence in _NAMED]


def sentences_of(text: Column) -> Column:
    """A text's sentences, which end at punctuation or a blank line and may hold several lines.

    Comment marks and all else before the first letter or digit of a line are left out.
    """
    bare = F.regexp_replace(text, r"(?md)^[^\p{L}\p{N}\n]*+(?:(?:dnl|rem|REM|[cC])[ \t]++)?", "")
    return F.split(bare, r"[.!?:;]\s+|\n\s*\n")


def plain_words(sentence: Column) -> Column:
    """A sentence in lower case, with single blanks for all that is neither letter, digit nor line end.

    The names of works and owners in known sentences are all the same here.
    """
    words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}\n]+", " "))
    for pattern, same in NAMES:
        words = F.regexp_replace(words, pattern, same)
    return words


def sentences_in_lines(words: Column, known: list[str]) -> Column:
    """The known sentences that fill whole lines of a sentence's plain words, in order.

    A heading or a copyright line often stands before a notice without punctuation, so one may start and end at any
    line. A list number before it is passed over. Of two that start alike, the longer one counts.
    """
    choices = "|".join(sentence.replace(" ", r"[ \n]++") for sentence in sorted(known, key=len, reverse=True))
    found = F.regexp_extract_all(words, F.lit(rf"(?md)^ ?(?:[0-9a-z]{{1,2}} )?({choices}) ?$"), F.lit(1))
    return F.transform(found, lambda sentence: F.regexp_replace(sentence, r"[ \n]+", " "))


def _known_sentences(spark: SparkSession) -> DataFrame:
    """Parts of the known sentences, normalised as those of a document are."""
    rows = spark.createDataFrame(list(SENTENCES.items()), "name string, text string")
    parts = rows.select("name", F.posexplode(sentences_of(F.col("text"))).alias("part", "sentence"))
    return parts.select("name", "part", plain_words(F.col("sentence")).alias("words")).where("words != ''")


def licence_notices(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Every licence notice in every whole text: the id column, ``licence``, ``first_sentence``, ``last_sentence``.

    Sentences are counted from 0. Only sentences that a licence has leave the task that reads a text; they are then
    put in order and compared with the rules. A document may state several licences, or one several times; each
    is a row. Null and empty texts state none, and an empty table gives no rows. Rows that share an id are searched one by one. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    known_parts = _known_sentences(spark).orderBy("name", "part").collect()
    known = spark.createDataFrame([(row["words"], f"{row['name']}/{row['part']}") for row in known_parts], "words string, sentence_id string")
    # The number is given before the text is split; all its sentences share it.
    rows = docs.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row_number"), F.col(text_column).alias("text"))
    split = rows.select("id", "row_number", F.posexplode(sentences_of(F.col("text"))).alias("place", "sentence"))
    stated = sentences_in_lines(plain_words(F.col("sentence")), [row["words"] for row in known_parts])
    numbered = split.select("id", "row_number", "place", F.posexplode(stated).alias("nth", "words"))
    found = numbered.join(F.broadcast(known), "words")
    sequences = found.groupBy("row_number", "id").agg(F.sort_array(F.collect_list(F.struct("place", "nth", "sentence_id"))).alias("seen"))

    parts = Counter(row["name"] for row in known_parts)
    rules = spark.createDataFrame(
        [(licence, [f"{name}/{part}" for name in names for part in range(parts[name])]) for licence, names in RULES],
        "licence string, rule array<string>",
    )
    starts = sequences.select("id", "seen", F.posexplode("seen.sentence_id").alias("start", "first_id"))
    matches = starts.join(F.broadcast(rules), F.col("first_id") == F.col("rule")[0]).where(
        F.slice("seen.sentence_id", F.col("start") + 1, F.size("rule")) == F.col("rule")
    )
    last = F.col("start") + F.size("rule") - 1
    return matches.select(
        F.col("id").alias(id_column), "licence",
        F.col("seen")[F.col("start")]["place"].alias("first_sentence"), F.col("seen")[last]["place"].alias("last_sentence"),
    )


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All licence notices in ``documents``."""
    return licence_notices(documents(spark, base_dir), "doc_id", "text")

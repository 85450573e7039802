"""Licence notices as their authors publish them, and shards of tables in which tiny records crowd."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from cutover.llm import licences, sharding
from cutover.llm.components import connected_components

NOTICES = {
    "MIT": "This package is released under the MIT License.",
    "GPL-2.0": """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License version 2 as
 * published by the Free Software Foundation.""",
    "LGPL-2.1-or-later": """   This library is free software; you can redistribute it and/or
   modify it under the terms of the GNU Lesser General Public
   License as published by the Free Software Foundation; either
   version 2.1 of the License, or (at your option) any later version.""",
    "AGPL-3.0-or-later": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU Affero General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy, modify, publish it.",
    "Apache-2.0": "// SPDX-License-Identifier: Apache-2.0\n#include <stdio.h>",
    "BSD-3-Clause": """Copyright (c) 1990 The Regents of the University of California.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED.""",
}


def test_published_notices_are_found(spark):
    docs = spark.createDataFrame([*NOTICES.items(), ("none", "The MIT License is short."), ("null", None)], "doc_id string, text string")
    found = licences.licence_notices(docs, "doc_id", "text").collect()
    assert sorted((r.doc_id, r.licence) for r in found) == sorted((name, name) for name in NOTICES)
    assert licences.licence_notices(docs.where("false"), "doc_id", "text").isEmpty()


def test_overfull_ranges_are_subdivided(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_RANGE", 200)
    sizes = [0] * 6000 + [5000] * 300
    rows = spark.createDataFrame([(n, size) for n, size in enumerate(sizes)], "id int, size int").repartition(4)
    keyed = rows.select((F.col("size") + 16).alias("size"), sharding.spread_key(F.when(F.col("size") > 0, F.col("id")), F.col("id")).alias("key"))
    total = keyed.agg(F.sum("size")).first()[0]
    ranges = keyed.groupBy(sharding.range_of(F.col("key"), sharding.even_splitters(keyed, 8, total)).alias("range")).count()
    assert ranges.agg(F.max("count")).first()[0] <= 2 * 200
    placed = sharding.shard_by_bytes(rows, 5, F.col("size") + 16, F.col("size"), [F.col("id")]).collect()
    held = Counter()
    for row in placed:
        held[row.shard] += row.size
    assert len(placed) == len(sizes) and max(held.values()) - min(held.values()) <= 2 * 5016
    for shard in held:
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(sum(r.shard == shard for r in placed)))


def test_components_equal_a_plain_search(spark):
    rng = random.Random(6)
    numbers = rng.sample(range(1000), 400)
    links = list(zip(numbers[:150], numbers[1:150])) + [(numbers[150], n) for n in numbers[151:200]]
    links += [(rng.choice(numbers[200:]), rng.choice(numbers[200:])) for _ in range(130)] + links[:20]
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    expected = {n: r for n, r in root.items() if any(a != b and n in (a, b) for a, b in links)}
    frame = spark.createDataFrame(links, "a bigint, b bigint")
    assert {r.node: r.component for r in connected_components(frame).collect()} == expected
    assert connected_components(frame.where("false")).isEmpty()


def test_components_of_links_that_differ_each_time_they_are_computed(spark):
    def tree(batches):
        for _ in batches:
            ends = [random.sample((n, random.randrange(n)), 2) for n in range(1, 300)]
            yield pa.RecordBatch.from_pydict({"a": [a for a, _ in ends], "b": [b for _, b in ends]})

    links = spark.range(1).repartition(1).mapInArrow(tree, "a bigint, b bigint")
    assert sorted(tuple(r) for r in connected_components(links).collect()) == [(n, 0) for n in range(300)]

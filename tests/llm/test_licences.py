from pyspark.sql import functions as F

from eventlens.llm.licences import fit_notices, least_probability, licences


def test_notices_are_found_and_named(spark):
    plain = "The story goes on under the bridge of the town.\nA version of it was told in general."
    cases = [
        ("Text.\nLicensed under the Apache License, Version 2.0.\nMore text", [(1, "apache")]),
        ("Released under the MIT License.", [(0, "mit")]),
        ("This work is licensed under the GNU General Public License, version 3.", [(0, "gpl")]),
        ("x\n\nLicensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0.", [(2, "cc-by-nc"), (3, "cc-by")]),
        ("You may use this under the terms of the Mozilla Public License 2.0", [(0, "mpl")]),
        (plain, []), ("", []), (None, []), ("The license plate of the car", []), ("word " * 50_000 + "\nMIT License", [(1, "mit")]),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)] + [(i, plain) for i in range(100, 200)], "doc_id long, text string")
    model = fit_notices(docs)
    found = docs.where("doc_id < 100").orderBy("doc_id").select(licences(F.col("text"), model).alias("x")).collect()
    assert [[(n["paragraph"], n["family"]) for n in r["x"]] for r in found] == [want for _, want in cases]
    empty = docs.limit(0)
    assert empty.select(licences(F.col("text"), fit_notices(empty))).count() == 0


GPL_HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
BSD_GRANT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""


def test_wrapped_texts_and_names_without_versions(spark):
    cases = [
        ("Released under the GNU General Public License.", [(0, "gpl")]),
        ("Licensed under the Apache License.\nReleased under the Mozilla Public License.", [(0, "apache"), (1, "mpl")]),
        (f"{GPL_HEADER}\n\nMIT License\n\n{MIT_GRANT}", [(0, "gpl"), (5, "mit"), (7, "mit")]),
        (f"Text.\n\n\n{BSD_GRANT}", [(3, "bsd")]),
        ("The whole of this work has been released under the GNU\nGeneral Public License.\nMIT License", [(0, "gpl"), (2, "mit")]),
        ("MIT License\nApache License\nGPL-3.0 license", [(0, "mit"), (1, "apache"), (2, "gpl")]),
        ("Released under the Sleepycat Public License.", [(0, "unknown")]),
    ]
    plain = [(i, "The story goes on under the bridge of the town.") for i in range(100, 200)]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)] + plain, "doc_id long, text string")
    model = fit_notices(docs)
    found = docs.where("doc_id < 100").orderBy("doc_id").select(licences(F.col("text"), model).alias("x")).collect()
    assert [[(n["paragraph"], n["family"]) for n in r["x"]] for r in found] == [want for _, want in cases]


ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""


def test_tags_short_names_and_several_licences(spark):
    cases = [
        ("# SPDX-License-Identifier: MIT", [(0, "mit")]),
        ("x\n// SPDX-License-Identifier: GPL-2.0-or-later", [(1, "gpl")]),
        ("License: MIT", [(0, "mit")]),
        ("Licensed under GPLv2.", [(0, "gpl")]),
        ("This tool is licensed under the GPL v2 or later", [(0, "gpl")]),
        ("License: BSD-3-Clause\nLicense: LGPL-2.1-only", [(0, "bsd"), (1, "lgpl")]),
        (ISC_GRANT, [(0, "isc")]),
        ("Released under CC0 1.0 Universal.", [(0, "cc0")]),
        ("SPDX-License-Identifier: CC0-1.0", [(0, "cc0")]),
        ("Dual-licensed under MIT and Apache-2.0", [(0, "apache"), (0, "mit")]),
        ("Licensed under the Apache License, Version 2.0 or the MIT License.", [(0, "apache"), (0, "mit")]),
        ("She taught at Harvard and MIT. The license was lost at MIT.", []),
        ("A helicopter, the Apache, flew over the ISC and MIT.", []),
    ]
    plain = [(i, "The story goes on under the bridge of the town.") for i in range(100, 200)]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)] + plain, "doc_id long, text string")
    model = fit_notices(docs)
    found = docs.where("doc_id < 100").orderBy("doc_id").select("text", licences(F.col("text"), model).alias("x")).collect()
    assert [(r["text"], sorted((n["paragraph"], n["family"]) for n in r["x"])) for r in found] == cases


def test_least_probability_parts_right_from_wrong():
    assert 0.6 < least_probability([(0.3, False), (0.6, False), (0.9, True), (0.95, True)]) < 0.9
    assert least_probability([(0.5, False), (0.2, True), (0.3, True), (0.9, True)]) < 0.2

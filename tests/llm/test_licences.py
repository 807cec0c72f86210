import re

from objlog.llm.licences import RULES, SENTENCES, SIGNS, find_licences
from tests.llm.brute import odd_docs, sample


def found(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["licences"] for r in find_licences(docs).orderBy("row.doc_id").collect()]


def test_sentences_and_rules(spark):
    grant = SENTENCES["permission"][0].capitalize()
    keep = SENTENCES["keep-notice"][0].capitalize()
    assert found(
        spark, "Some text.\nLicensed under the Apache License, Version 2.0.\nAll rights reserved.", f"{grant}:\n\n{keep}.",
        f"{keep}. {grant}.", "Released under\nthe MIT   License", "I have a driving license.", "", None,
    ) == [["Apache-2.0", "all-rights-reserved"], ["MIT"], [], ["MIT"], [], [], []]


BSD = """Copyright (c) 2020, A. Holder

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice,
   this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_NAMES = """3. Neither the name of {} nor the names of its contributors may be
   used to endorse or promote products derived from this software without
   specific prior written permission.
"""
BSD_ADVERTISING = """3. All advertising materials mentioning features or use of this software
   must display the following acknowledgement:
     This product includes software developed by the organization.
"""
GNU = """Copyright (C) 2020  A. Holder

This {} is free software{} you can redistribute it and/or modify
it under the terms of the GNU {} as published by
the Free Software Foundation{} either version {} of the License, or
(at your option) any later version.
"""
MIT = """MIT License

Copyright (c) 2020 A. Holder

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
ISC = """Copyright (c) 2020 A. Holder

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
APACHE = """Copyright 2020 A. Holder

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
"""
CC = "This work is licensed under a Creative Commons {} 4.0 International License."
#: Notices as their licences print them, with the names they have here.
NOTICES = [
    (BSD, "BSD-2-Clause"), (BSD + BSD_NAMES.format("the copyright holder"), "BSD-3-Clause"),
    (BSD + BSD_NAMES.format("Holder Inc."), "BSD-3-Clause"),
    (BSD + BSD_ADVERTISING + BSD_NAMES.format("the organization").replace("3.", "4."), "BSD-4-Clause"),
    (GNU.format("program", ";", "General Public License", ";", "2"), "GPL-2.0"),
    (GNU.format("program", ":", "General Public License", ",", "3"), "GPL-3.0"),
    (GNU.format("library", ";", "Library General Public License", ";", "2"), "LGPL-2.0"),
    (GNU.format("library", ";", "Lesser General Public License", ";", "2.1"), "LGPL-2.1"),
    (GNU.format("program", ":", "Lesser General Public License", ",", "3"), "LGPL-3.0"),
    (GNU.format("program", ":", "Affero General Public License", ",", "3"), "AGPL-3.0"),
    (MIT, "MIT"), (ISC, "ISC"), (MPL, "MPL-2.0"), (APACHE, "Apache-2.0"), (CC.format("Attribution"), "CC-BY-4.0"),
    (CC.format("Attribution-ShareAlike"), "CC-BY-SA-4.0"), (CC.format("Attribution-NonCommercial"), "CC-BY-NC-4.0"),
    ("Released under the CC0 license.", "CC0-1.0"), ("Copyright 2020 A. Holder. All rights reserved.", "all-rights-reserved"),
]


def test_original_notices(spark):
    assert {name for _, name in NOTICES} | {name for names in SHORT.values() for name in names} == set(RULES)
    assert found(spark, *(text for text, _ in NOTICES)) == [[name] for _, name in NOTICES]
    as_comments = [text.replace("\n", "\n * ") for text, _ in NOTICES]
    assert found(spark, *as_comments) == [[name] for _, name in NOTICES]
    assert found(spark, f"{NOTICES[1][0]}\n{BSD}") == [["BSD-2-Clause", "BSD-3-Clause"]]


def test_every_sentence_can_be_found():
    def seen(name):
        return all(re.search(SIGNS, s) or "gnu general" in s for s in SENTENCES[name])

    assert all(any(map(seen, seq)) for rules in RULES.values() for seq in rules)
    assert {i for rules in RULES.values() for seq in rules for i in seq} <= set(SENTENCES)
    listed = [s for all_ in SENTENCES.values() for s in all_]
    assert len(listed) == len(set(listed))


def test_whole_documents(spark, data_dir):
    docs = sample(spark, data_dir, folder="sf0.1")
    named = find_licences(docs).where("array_contains(licences, 'MIT')").count()
    assert named == docs.where("text like '%Released under the MIT License.%'").count() > 0
    assert all(r["licences"] == [] for r in find_licences(odd_docs(spark)).collect())
    assert find_licences(odd_docs(spark).limit(0)).count() == 0


SHORT = {
    "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
    "// SPDX-License-Identifier: MIT\nint main() {}": ["MIT"],
    "# SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
    "/* SPDX-License-Identifier: GPL-2.0-or-later */": ["GPL-2.0"],
    "Released under the Apache 2.0 license.": ["Apache-2.0"],
    "                                 Apache License\n                           Version 2.0, January 2004\n": ["Apache-2.0"],
    "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy": ["Unlicense"],
    "Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it "
    "and redistribute it\nfreely, subject to the following restrictions:\n": ["Zlib"],
    "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is "
    "available at https://www.eclipse.org/legal/epl-2.0/": ["EPL-2.0"],
    "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": ["CC-BY-SA-3.0"],
    "MIT\nis a school. The license of the driver - Apache 2.0 - is old.": [],
}


def test_short_notices_and_tags(spark):
    assert dict(zip(SHORT, found(spark, *SHORT), strict=True)) == SHORT

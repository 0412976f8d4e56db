import re

import pytest
from llm.odd_texts import ODD_TEXTS

from hopcount.llm.license_scan import GRANTS, MENTION, NOTICES, notice_words, scan, train


@pytest.fixture(scope="module")
def model(corpus):
    return train(corpus)


def test_notices_are_named_and_others_are_unknown(documents, model):
    # A grant without its clauses could be of several licences.
    grant = lambda text: any(g in " ".join(notice_words(text)) for g in GRANTS)
    known = [("unknown" if grant(text) else family, text) for family, texts in NOTICES.items() for text in texts]
    others = ["Licensed under the Wobbly License, version 9.", "The licence fee is due in May.",
              "This work is licensed under the GNU General Public License, version 7."]
    docs = documents([*(f"Some words.\n{text}\nMore words." for _, text in known), *others])
    got = {r.doc_id: r for r in scan(docs, *model).collect()}
    assert [got[i].family for i in range(len(known))] == [family for family, _ in known]
    assert all(got[i].paragraph_no == 1 for i in range(len(known)))
    assert [got[len(known) + i].family for i in range(len(others))] == ["unknown"] * len(others)


def test_wrapped_notices_headers_and_identifiers(documents, model):
    known = [
        ("MIT", "MIT License"), ("MIT", "// SPDX-License-Identifier: MIT"), ("Apache-2.0", "# SPDX-License-Identifier: Apache-2.0"),
        ("MIT", "Permission is hereby granted, free of charge, to any person obtaining\na copy of this software and associated documentation files (the\n"
                "\"Software\"), to deal in the Software without restriction"),
        ("BSD-3-Clause", " * Redistribution and use in source and binary forms, with or without\n * modification, are\n * permitted provided that"
                         "\n\n * 3. Neither the\n * name of"),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed"),
        ("GPL-3.0", "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
                    "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."),
        ("Apache-2.0", "Licensed under the Apache License,\nVersion 2.0 (the \"License\"); you may not use this file"),
    ]
    others = ["SPDX-License-Identifier: EPL-2.0", "Licensed under CC BY-ND 4.0.", "subject to the terms of the Mozilla Public\n\nLicense, v. 2.0.",
              "Staff at MIT renew the software license in May."]
    docs = documents([*(f"Some words here.\n{text}\nMore words." for _, text in known), *others])
    got = {}
    for r in scan(docs, *model).collect():
        got.setdefault(r.doc_id, set()).add(r.family)
    assert [got[i] - {"unknown"} for i in range(len(known))] == [{family} for family, _ in known]
    assert [got[len(known) + i] for i in range(len(others))] == [{"unknown"}] * len(others)


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
{} the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software"""
BSD = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS"""
THIRD = """
3. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software.
"""
FOURTH = """
3. All advertising materials mentioning features or use of this software must
   display the following acknowledgement.
"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted{}

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"""
BOOST = """Permission is hereby granted, free of charge, to any person or organization
obtaining a copy of the software and accompanying documentation covered by
this license to use, reproduce, display, distribute, execute, and transmit"""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {} General Public License as published
by the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""


def test_licences_that_begin_alike(documents, model):
    texts = [
        ("MIT", MIT.format("in")), ("NCSA", MIT.format("with")), ("BSD-2-Clause", BSD.format("")), ("BSD-3-Clause", BSD.format(THIRD)),
        ("unknown", BSD.format(FOURTH + THIRD)), ("ISC", ISC.format(", provided that the above\ncopyright notice and this permission notice appear in all copies.")),
        ("unknown", ISC.format(".")), ("unknown", BOOST), ("AGPL-3.0", GPL.format("Affero", 3)), ("LGPL-2.1", GPL.format("Lesser", 2.1)),
        ("LGPL-3.0", GPL.format("Lesser", 3)), ("CC-BY-4.0", "This work is available under CC BY 4.0."), ("CC-BY-SA-4.0", "This work is licensed under CC BY-SA 4.0."),
        ("unknown", "This work is licensed under CC BY-NC-SA 4.0."), ("CC-BY-NC-4.0", "Shared under the terms: licensed under CC BY-NC 4.0.")]
    got = {i: set() for i in range(len(texts))}
    for r in scan(documents([text for _, text in texts]), *model).collect():
        got[r.doc_id].add(r.family)
    assert [(i, sorted(got[i] - {"unknown"}) or ["unknown"]) for i in got] == [(i, [family]) for i, (family, _) in enumerate(texts)]


def test_every_notice_mentions_licensing():
    assert all(re.search(MENTION, text) for texts in NOTICES.values() for text in texts)


def test_null_ids_repeated_rows_and_empty_tables(documents, model):
    docs = documents([*ODD_TEXTS, (None, "All rights reserved."), (1, "All rights reserved."), (1, "All rights reserved.")])
    assert sorted((r.doc_id or 0, r.family) for r in scan(docs, *model).collect()) == [(i, "all-rights-reserved") for i in (0, 1, 1)]
    assert scan(docs.limit(0), *model).count() == 0

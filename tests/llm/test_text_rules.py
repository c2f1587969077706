"""Quality counts, credentials and licences against plain Python."""

import random
import re
import string
from collections import Counter

import pytest

from touchline.llm import language, licenses, quality, secrets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_lines_go_before_documents():
    prose = "We walked along the old canal until the sun had set behind the hills."
    more = "Then somebody lit a fire, and nobody wanted to go home."
    menu = "home | about | contact | login |"
    *_, kept, share, text = quality.assess_text(f"{menu}\n{prose}\nRead more\n{more}")
    assert kept and share > 0.5 and text == f"{prose}\n{more}"
    assert not quality.assess_text(f"{menu}\n{menu} x\n{menu} y\nFine.")[6]


def test_prose_with_words_of_notices_stays():
    for line in (
        "In April we spread more seed over the lower field, and the birds came.", "It was a dialog in tones that nobody in the room had heard before.",
        "Those who read more than one paper a day knew about the flood by noon.",
    ):
        *_, kept, _, text = quality.assess_text(line)
        assert kept and text == line
    for line in ("Click here to read more.", "We use cookies. Accept cookies?", "© Example Ltd. All rights reserved.", "Privacy policy and terms of use apply."):
        assert quality.line_fails(line.encode(), line.encode().split())


def test_inferred_formats_tell_unseen_credentials():
    """Keys and words are made up: letters, digits and dashes in a fixed form against compound words."""
    draw = random.Random(1)
    key = lambda: "k-" + "".join(draw.choices("ABCDEFGH", k=10)) + "-" + "".join(draw.choices("0123456789", k=12))
    word = lambda: "".join(draw.choices(["then", "ing", "ation", "ou", "er", "and"], k=8))
    model = secrets.FormatModel(secrets.infer(key() for _ in range(300)), secrets.infer(word() for _ in range(300)))
    assert all(model.score(key()) > secrets.LEAST_SCORE for _ in range(100))
    assert all(model.score(word()) < secrets.LEAST_SCORE for _ in range(100))
    assert len(model.secret.moves) < 300 * 25 / 10  # far fewer states than the prefix tree


def test_longer_names_suppress_shorter_ones(spark):
    notes = {
        1: "This file is licensed under the GNU Lesser General Public License, version 2.1.", 2: "Licensed under CC BY-NC 4.0.",
        3: "SPDX-License-Identifier: Apache-2.0", 4: "Available under the BSD 3-Clause License or the Unlicense", 5: "She got her driving licence.",
    }
    rows = spark.createDataFrame(list(notes.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["labels"] for r in licenses.detect(rows).collect()}
    assert found == {1: "gpl,lgpl-2.1", 2: "cc-by-nc", 3: "apache-2.0", 4: "bsd-3-clause,unlicense", 5: ""}


def test_joined_versions_and_lists_of_licences(spark):
    """Notices are made up."""
    notes = {
        "This code is licensed under the GPLv3.": "gpl-3.0", "Licensed under the GPLv2 or later": "gpl-2.0", "Released under LGPLv3": "lgpl-3.0",
        "Distributed under the GNU AGPLv3": "agpl-3.0", "SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2.0,mit",
        "SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0 OR (MIT AND BSD-3-Clause)": "bsd-3-clause,gpl-2.0,mit",
        "Licensed under the MIT, ISC and Zlib licenses, and nothing else.": "isc,mit,zlib", "Licensed under either MIT or ISC": "isc,mit", "Released under MIT and loved by Apache pilots": "mit",
        "SPDX-License-Identifier: MIT OR Apache-2.0 OR BSD-3-Clause OR GPL-3.0 OR MPL-2.0 OR ISC OR Zlib": "apache-2.0,bsd-3-clause,gpl-3.0,isc,mit,mpl-2.0,zlib",
    }
    rows = spark.createDataFrame(list(enumerate(notes)), "doc_id long, text string")
    found = {r["doc_id"]: r["labels"] for r in licenses.detect(rows).collect()}
    assert found == dict(enumerate(notes.values()))


def test_signs_in_prose_and_lines_without_spaces_stay():
    for line in ("Prices rose 5% in May and 7% in June.", "Smith & Sons bought Jones & Co. last year.", "It cost $20 then and $35 now.", "昨天我们沿着旧运河散步直到太阳落到山后面去了"):
        assert not quality.line_fails(line.encode(), line.encode().split()), line
    for line in ("home | about | contact | login |", "<b> <i> text </i> </b>", "### *** ###", "联系我们", "$$$ win %%% now &&&"):
        assert quality.line_fails(line.encode(), line.encode().split()), line


def test_numerals_are_no_letters():
    assert not any(map(language.has_letter, ("½", "² ①", "12 !?", "", "_"))) and all(map(language.has_letter, ("1a", "é", "日本")))


@pytest.mark.parametrize("unknown", [0, 40, 200])
def test_credentials_among_the_ordinary_strings_do_not_hide_their_format(unknown):
    """Strings are made up: random letters and digits for credentials, joined syllables for ordinary ones."""
    draw = random.Random(unknown)
    token = lambda: "".join(draw.choice(string.ascii_letters + string.digits) for _ in range(32))
    path = lambda: "".join(draw.choice(["con", "ter", "na", "tion", "vi", "der", "ser", "path", "-", "/", "ment"]) for _ in range(10))
    model = secrets.learn([token() for _ in range(400)], [path() for _ in range(400 - unknown)] + [token() for _ in range(unknown)])
    assert sum(model.score(token()) >= secrets.LEAST_SCORE for _ in range(200)) > 190
    assert sum(model.score(path()) >= secrets.LEAST_SCORE for _ in range(200)) < 4

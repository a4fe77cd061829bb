"""Helpers that work on one text, against plain versions and hand-worked cases. All texts are made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tidemark.llm.html_text import main_text
from tidemark.llm.language import _most_votes, _one_versus_one
from tidemark.llm.packing import Capacities, OpenSequences, WordIds
from tidemark.llm.quality_rules import text_stats
from tidemark.llm.simhash import simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@given(st.text(alphabet="ab \n\té#\x1c", max_size=80))
def test_text_stats_match_plain_counts(text):
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    assert text_stats(text) == {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": text.count("#"),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
    }


@given(st.text(alphabet="abAB É\n\x1c", max_size=60))
def test_simhash_matches_bitwise_votes(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    want = sum((2 * sum(h >> k & 1 for h in hashes) > len(hashes)) << k for k in range(64))
    assert simhash(text, 3) % 2**64 == want


def test_main_text_keeps_the_article_only():
    html = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Menu</a></nav>"
        "<div class='cookie-notice'>We use cookies</div><article><h1>A &amp; B</h1><p>One\n two<br>three</p>"
        "<script>var t='</p>';</script><p>Four</p><div class='comments'><p>First!</p></div></article>"
        "<footer>&copy; us</footer></body></html>"
    )
    assert main_text(html) == "A & B\nOne two three\nFour"
    assert main_text("<ul><li><a>Home</a></li></ul><p>Plain text</p><p>More</p><ul><li><a>Next</a></li></ul>") == "Plain text\nMore"
    assert main_text(None) == main_text("") == main_text("<nav>Menu</nav>") == ""


@pytest.mark.parametrize("wrapper", ["div class='layout has-sidebar'", "div class='content no-sidebar'", "div class='modal'", "form id='login'"])
def test_main_text_survives_wrappers_and_heading_ids(wrapper):
    tag = wrapper.split()[0]
    text = "<h2 id='related-work'>Related work</h2><p>One long text</p><h2 id='social'>Social</h2><p>Two</p>"
    aside = "<div class='related-posts'><article>Card</article></div><div class='ad-slot'>Buy</div>"
    assert main_text(f"<body><{wrapper}><article>{text}</article>{aside}</{tag}></body>") == "Related work\nOne long text\nSocial\nTwo"
    assert main_text(f"<body><{wrapper}>{text}</{tag}></body>") == "Related work\nOne long text\nSocial\nTwo"


def test_main_text_keeps_linked_titles_and_sources():
    links = "<ul><li><a>S1</a></li><li><a>S2</a></li><li><a>S3</a></li><li><a>S4</a></li></ul>"
    text = f"<h1><a>Title</a></h1><p>One</p>{links}<p>Two</p><p><a>Last</a></p>"
    assert main_text(f"<nav>Menu</nav><article>{text}</article>") == "Title\nOne\nS1\nS2\nS3\nS4\nTwo\nLast"
    plain = "<h1><a>Title</a></h1><p>One</p><p>Two</p><p><a>Last</a></p>"
    assert main_text(f"<ul><li><a>Home</a></li></ul><div>{plain}</div><h3><a>More</a></h3>{links}") == "Title\nOne\nTwo\nLast"


def test_main_text_leaves_out_short_plain_blocks():
    long = "Many words make up this long paragraph of the text. " * 6
    sources = "<ul>" + "<li><a>Source</a></li>" * 4 + "</ul>"
    text = f"<h1>Title</h1><p>Short lead</p><p>{long}</p><p>{long}</p>{sources}<p>{long}</p><p>The end.</p>"
    plain = "<div>We use cookies to improve this site.</div>"
    page = f"{plain}<div>{text}</div><div>Buy two, pay for one</div><div><p>Copyright of the owners</p></div>"
    want = ["Title", "Short lead", long.strip(), long.strip(), *["Source"] * 4, long.strip(), "The end."]
    assert main_text(page).split("\n") == want
    assert main_text(f"{plain}<div>{long}</div><div>{long}</div>{plain}") == f"{long.strip()}\n{long.strip()}"


def test_a_language_between_its_relatives_is_told_apart():
    # The middle one of three cannot be cut off from both others by one line.
    x = np.repeat(np.array([[-1.0], [0.0], [1.0]], dtype=np.float32), 20, axis=0)
    names = np.repeat(np.array(["da", "no", "sv"], dtype=object), 20)
    machines = _one_versus_one(x, names)
    assert [_most_votes(machines, np.array([v, 1.0]))[0] for v in (-1, 0, 1)] == ["da", "no", "sv"]


def test_sequences_respect_every_capacity():
    limits = Capacities(tokens=100, documents=3, attention=5_000, weights=(1.0, 0.5, 0.5))
    open_sequences, filled = OpenSequences(limits, 0), {}
    for length in np.random.default_rng(5).integers(1, 70, 400):
        sequence, offset = open_sequences.place(int(length))
        placed = filled.setdefault(sequence, [])
        assert offset == sum(placed)
        placed.append(int(length))
    for placed in filled.values():
        assert sum(placed) <= 100 and len(placed) <= 3 and sum(n * n for n in placed) <= 5_000


@pytest.mark.parametrize("text", ["", " ", "Don't  stop\n\n12 'S é\x1cq\tz \x85漢字", "a\x0bb\x1fc <|endoftext|>d"])
def test_word_wise_ids_equal_whole_text_ids(text):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = np.frombuffer(WordIds(path).encode(text), dtype="<u4")
    assert ids.tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_word_ids_with_little_memory():
    """Forgetting words, special tokens inside words and letters of several scripts leave the ids alone."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ours, library, rng = WordIds(path, remembered_chars=500), Tokenizer.from_file(path), random.Random(1)
    signs = [*"aAbSstT'’dDlLmMrRvVeE019.,-_<|> \n\t\xa0éÉßİΣς日́\x00ﬁ", "<|endoftext|>", "'ll", " word" * 30, "x" * 90]
    for _ in range(3000):
        text = "".join(rng.choices(signs, k=rng.randrange(30)))
        assert np.frombuffer(ours.encode(text), dtype="<u4").tolist() == library.encode(text, add_special_tokens=False).ids

"""Tests for HTML main text extraction. All pages are synthetic, and some are intentionally malformed."""

import html
import random
import re

from tests.llm.support import read_sample_table, with_conflicting_columns
from tests.support import bag, collect_by_key, collect_dicts, create_df
from tieout.llm import queries
from tieout.llm.html_blocks import page_blocks
from tieout.llm.html_extraction import STOP_WORDS, extract_main_text

PAGES_SCHEMA = "page_id BIGINT, html STRING"
FIRST_PARAGRAPH = (
    "The river rose in the night and the people of the town moved to the hills with all that they had. "
    * 3
)
SECOND_PARAGRAPH = (
    "It was a week before the water fell, and by then the bridge to the market was gone for good. "
    * 3
)
COMMENT = (
    "I think that this is the best thing I have read in a long time and I will share it with you. "
    * 4
)
COOKIE_NOTICE = "We use cookies to give you the best of this site, and by staying on it you agree to the use of them."
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a><li><a href='/about'>About us</a></ul>"
BODY = f"<h1>The flood</h1><p>{FIRST_PARAGRAPH}</p><p>No one slept.</p><h2>After</h2><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = (
    f"The flood {FIRST_PARAGRAPH}No one slept. After {SECOND_PARAGRAPH}".strip()
)

LAYOUTS = [
    f"""<html><head><title>Site</title><style>p {{color: red}}</style><script>x = "</p><p>no"</script></head>
    <body><header><h1>Site</h1></header><nav>{MENU}</nav><div class="cookie-bar">{COOKIE_NOTICE}</div><main>
    <article>{BODY}<div class="ad">{COOKIE_NOTICE}</div><footer>Filed under weather</footer></article>
    <section id="comments"><article><p>{COMMENT}</p></article></section></main><aside><p>{COOKIE_NOTICE}</p></aside>
    <form><label>Your name</label><textarea><p>Write here</p></textarea></form><footer>© Site</footer>""",
    f"""<body class="has-sidebar"><div id="pageHeader">Site</div><div class="main-menu">{MENU}</div>
    <div class="layout with-sidebar"><div class="post">{BODY}</div><div class="sidebar"><p>{COOKIE_NOTICE}</p></div>
    <div class="comment-list"><p>{COMMENT}</p><p>{COMMENT}</p></div></div><div class="footer">{COOKIE_NOTICE}</div>""",
    f"""<div class=a1>{MENU}</div><div class=a2><p>{COOKIE_NOTICE}</div><div class=a3>{BODY}</div>
    <div class=a4><div><p>{COMMENT}</div><div><p>{COMMENT}</div></div><div class=a5>All rights reserved</div>""",
    f"<TABLE><TR><TD>{MENU}<TD>{BODY}<TD><A HREF=/buy>Buy now</A></TABLE><CENTER>© Site</CENTER>",
    f"<form id=page><div>{MENU}</div><div>{BODY}<h3>More stories</h3>{MENU}</div></form>",
    f"<main><article class='post comments-open'>{BODY}</article><article><p>{COMMENT * 3}</p></article></main>",
    f"<article>{BODY}<p hidden>secret<p style='display: none'>secret<!-- <p>secret --></article>",
]


def extract_texts(spark, pages):
    text_by_id = collect_by_key(
        extract_main_text(create_df(spark, list(enumerate(pages)), PAGES_SCHEMA)),
        "page_id",
        "text",
    )
    return [text_by_id[page_id] for page_id in range(len(pages))]


def test_extracts_same_article_from_every_layout(spark):
    assert extract_texts(spark, LAYOUTS) == [ARTICLE_TEXT] * len(LAYOUTS)


def test_classifies_blocks_by_content_then_by_context(spark):
    core = f"<div><p>{FIRST_PARAGRAPH * 3}</p></div>"
    good_block = f"<p>{SECOND_PARAGRAPH}</p>"
    link_block = "<p><a href=/>Home</a></p>"
    keywords = "cheap watches bags shoes discount outlet " * 6
    near_good_text = FIRST_PARAGRAPH[:97]
    cases = {
        f"{good_block}<p>Short</p>{good_block}": f"{SECOND_PARAGRAPH}Short {SECOND_PARAGRAPH}",
        f"{good_block}<p>Short</p>": SECOND_PARAGRAPH,
        f"<p>Short</p>{good_block}": SECOND_PARAGRAPH,
        f"<p>Short</p><h2>Head</h2><p>Short</p>{good_block}": f"Head Short {SECOND_PARAGRAPH}",
        f"{good_block}<p>Short</p><p>{near_good_text}</p><p>Tail</p>": f"{SECOND_PARAGRAPH}Short {near_good_text}",
        f"<p>{near_good_text}</p>": "",
        f"{good_block}<p>{COOKIE_NOTICE}</p>{good_block}": SECOND_PARAGRAPH * 2,
        f"{good_block}<p>{keywords}</p>{good_block}": SECOND_PARAGRAPH * 2,
        f"<p>{FIRST_PARAGRAPH}<a href=/>{SECOND_PARAGRAPH}</a></p>": "",
    }
    pages = [f"{core}{link_block}{blocks}{link_block}" for blocks in cases]
    assert extract_texts(spark, pages) == [
        (FIRST_PARAGRAPH * 3 + expected).strip() for expected in cases.values()
    ]


def test_keeps_body_when_article_element_has_only_headline_and_teaser(spark):
    body = f"<p>{FIRST_PARAGRAPH}</p><p>No one slept.</p><p>{SECOND_PARAGRAPH}</p>"
    teasers = ["", "A town under water. ", SECOND_PARAGRAPH]
    for tag in ("div", "article"):
        trailing_html = f"<{tag}>{body}</{tag}><div>{MENU}</div><div>© Site</div>"
        pages = [
            f"<div>{MENU}</div><article><h1>The flood</h1><p>{teaser}</p></article>{trailing_html}"
            for teaser in teasers
        ]
        expected = [
            f"The flood {teaser}{FIRST_PARAGRAPH}No one slept. {SECOND_PARAGRAPH}".strip()
            for teaser in teasers
        ]
        assert extract_texts(spark, pages) == expected


def test_keeps_long_prose_regardless_of_container_name_or_article_boundary(spark):
    russian_text = (
        "Ночью река поднялась, и жители города ушли на холмы со всем, что у них было. "
        * 4
    )
    title = "<h1>The flood</h1>"
    continuation = f"<p>{SECOND_PARAGRAPH}</p><p>{FIRST_PARAGRAPH}</p>"
    section_ids = (
        "related-work",
        "side-effects",
        "discussion",
        "market-share",
        "ad-hoc-networks",
    )
    sections = "".join(
        f"<section id={section_id}><h2>Part</h2><p>{FIRST_PARAGRAPH}</p></section>"
        for section_id in section_ids
    )
    ads = f"<p>{'cheap watches bags shoes discount outlet ' * 6}</p><div class=share-buttons>Share this</div>"
    cases = {
        f"<article>{BODY}</article><div>{continuation}</div><div>{COOKIE_NOTICE}</div>": f"{ARTICLE_TEXT} {SECOND_PARAGRAPH}{FIRST_PARAGRAPH}",
        f"<article>{title}{sections}</article>": "The flood "
        + f"Part {FIRST_PARAGRAPH}" * len(section_ids),
        f"{title}<div class=content-sidebar-wrap>{continuation}</div>": f"The flood {SECOND_PARAGRAPH}{FIRST_PARAGRAPH}",
        f"<article>{title}</article><div><p>{russian_text}<p>{russian_text}</div>{MENU}": f"The flood {russian_text * 2}",
        f"<article>{BODY}{ads}<p>© 2026 The Site and all of its writers</p></article>": ARTICLE_TEXT,
        f"<main><article>{BODY}</article><div class=discussion><p>{COMMENT}</div></main>": ARTICLE_TEXT,
    }
    assert extract_texts(spark, list(cases)) == [
        text.strip() for text in cases.values()
    ]


def reference_block_label(block, has_stop_list):
    text = block["text"]
    tag = block["tag"]
    in_core = block["zone"] == "core"
    if block["zone"] in ("edge", "fence", "post"):
        return "G" if block["zone"] == "edge" else "B"
    words = re.findall(r"\w+", text.lower())
    link_density = block["link_chars"] / len(text)
    stop_word_density = (
        sum(word in STOP_WORDS for word in words) / len(words)
        if has_stop_list
        else "." in text
    )
    if tag == "h1" and (in_core or not link_density):
        return "H"
    if (
        link_density > 0.3
        and not in_core
        or link_density > 0.5
        and not (tag == "p" and text[-1] in ".!?")
    ):
        return "B"
    if tag == "h2":
        return "H"
    if text.startswith("©") or not in_core and "use cookies" in text:
        return "B"
    if len(text) < 70:
        return "N" if in_core and tag != "div" else "S"
    if stop_word_density >= 0.2 and len(text) > 200:
        return "G"
    is_keyword_list = (
        has_stop_list and not stop_word_density and text.replace(" ", "").isalnum()
    )
    return "N" if stop_word_density >= 0.12 or in_core and not is_keyword_list else "B"


def plain_text(page):
    """Extract the main text in pure Python: label each block, then keep or drop it based on its neighbours."""
    blocks = page_blocks(page)
    words = re.findall(r"\w+", " ".join(block["text"] for block in blocks).lower())
    has_stop_list = sum(word in STOP_WORDS for word in words) >= 0.06 * len(words)
    labels = [
        "B",
        *(reference_block_label(block, has_stop_list) for block in blocks),
        "B",
    ]
    kept_texts = []
    for i, block in enumerate(blocks, 1):
        prev_anchor = next(j for j in range(i, -1, -1) if labels[j] in "GB")
        next_anchor = next(j for j in range(i, len(labels)) if labels[j] in "GB")
        extends_prev_good = labels[prev_anchor] == "G" and "N" in labels[i:next_anchor]
        extends_next_good = labels[next_anchor] == "G" and {"N", "H"} & set(
            labels[prev_anchor : i + 1]
        )
        if (
            labels[prev_anchor] == labels[next_anchor] == "G"
            or extends_prev_good
            or extends_next_good
        ):
            kept_texts.append(block["text"])
    return " ".join(filter(None, kept_texts))


def test_random_pages_match_reference_implementation(spark):
    rng = random.Random(1)
    texts = [
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH[:93],
        COOKIE_NOTICE,
        "Short",
        "© Site",
        "cheap red hats bags shoes " * 4,
        "Река поднялась. " * 30,
    ]

    def generate_block():
        tag = rng.choice(["p", "p", "p", "div", "h1", "h2"])
        text = rng.choice(texts)
        return f"<{tag}>{text}{rng.choice(['', '', ' <a href=/>More on this</a>'])}</{tag}>"

    def generate_container():
        tag = rng.choice(["div", "div", "article", "main", "div class=discussion"])
        return f"<{tag}>{''.join(rng.choice([generate_block] * 5 + [generate_container])() for _ in range(4))}</{tag.split()[0]}>"

    pages = [
        "".join(generate_container() for _ in range(rng.randint(1, 3)))
        for _ in range(500)
    ]
    assert extract_texts(spark, pages) == list(map(plain_text, pages))


def test_handles_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><footer>Only furniture</footer>": "",
        "no markup at all": "no markup at all",
        "<p>a &lt;b&gt; &amp;amp; &#233;&#x1F600; <i>in</i>line<br>x\n\t y</p>": "a <b> &amp; é😀 inline x y",
        "<p title='a > b'>1 < 2</b></span><![broken]><p>cut off <a href='x": "1 < 2 cut off",
        "<p>kept</p><script>never closed <p>": "kept",
        "<div>" * 5000 + "<p>deep</p>": "deep",
        "<article>" + "<p>word" * 30_000: " ".join(["word"] * 30_000),
    }
    assert extract_texts(spark, list(cases)) == list(cases.values())


def test_preserves_rows_and_extra_columns(spark):
    pages_df = create_df(
        spark, [(1, "<p>é😀</p>"), (1, "<p>é😀</p>"), (None, None)], PAGES_SCHEMA
    )
    result_df = extract_main_text(
        with_conflicting_columns(pages_df, "text", "_blocks", "block", "run")
    )
    assert bag(result_df.select("page_id", "text", "n_chars", "_blocks")) == {
        (1, "é😀", 2, "clash"): 2,
        (None, "", 0, "clash"): 1,
    }
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_extracts_article_element_text_from_sample_pages(spark, data_root):
    text_by_id = {
        row["page_id"]: row["text"]
        for row in collect_dicts(queries.html_extraction(spark, data_root / "sf0.01"))
    }
    for page in read_sample_table(data_root / "sf0.01", "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        assert text_by_id[page["page_id"]] == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )

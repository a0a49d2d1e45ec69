"""Document rows that the tests build: made-up texts, odd ones among them."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, text_key string"

PROSE = [
    "The harbour master counted seventeen boats before breakfast and wrote the number on a slate near the gate.",
    "Nobody had repaired the northern lamp since spring, so the keeper carried a lantern along the wall at dusk.",
    "A letter from the council asked for quieter bells, fewer gulls and a clear account of the rope money.",
    "Rain came late that year; the fields behind the school stayed yellow until the second week of October.",
]


def documents(spark, texts, sources=None, langs=None, ids=None):
    """One row per text, with extra columns whose names clash with those that operators use."""
    rows = [
        (i if ids is None else ids[i], text, langs[i] if langs else "en", sources[i] if sources else f"s{i % 3}",
         len(text or ""), 7, "clash")
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", " ", "\n\n", "word", "é ß 😀 x", "a\tb\x0bc\rd", "same text", "same text", "\n".join(PROSE * 2), "x" * 50_000]

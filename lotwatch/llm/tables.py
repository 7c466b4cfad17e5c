"""Table schemas for a text corpus."""

from lotwatch.sources.tables import INT, LONG, STRING, Table

DOCUMENTS = Table(
    "documents",
    dict(doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG),
)

PAGES = Table("pages", dict(page_id=LONG, url=STRING, html=STRING))

# Binary (0/1) labels for a subset of the documents.
LABELS = Table("labels", dict(doc_id=LONG, quality=INT, toxic=INT))

# Test items that must not leak into training data.
BENCHMARK = Table("benchmark", dict(item_id=LONG, text=STRING))

CONVERSATIONS = Table(
    "conversations", dict(conv_id=LONG, turn=LONG, role=STRING, text=STRING)
)

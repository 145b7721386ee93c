"""Input table definitions for the text datasets in a data directory."""

from frostline.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = InputTable("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = InputTable("benchmark", "item_id bigint, text string")
CONVERSATIONS = InputTable(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)

"""Import raw dead-letter queue messages into the typed dead-letter table."""

from pyspark.sql import DataFrame

from meterlake.operators.dead_letters import decode_dead_letters
from meterlake.sources.dead_letter_table import DeadLetterTable


def import_dead_letter_queue(
    messages: DataFrame, table: DeadLetterTable, json_path: str | None = None
) -> None:
    """Decode messages, append those not yet in the table, and optionally export it as JSON."""
    table.add_new(decode_dead_letters(messages))
    if json_path is not None:
        table.export_json(json_path)

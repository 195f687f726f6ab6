"""Reference SQL for jobs whose result plain SQL states exactly.

Each constant is a query over the source tables registered as views under
their own names, written for DuckDB.  Tests compare the matching job with
it.  Verdicts on the message topic are not among them: DuckDB's JSON reader
accepts trailing commas and repeated keys and rejects text after the
object, so it would judge some payloads differently.
"""

DESTINATION_DUPLICATES = """
SELECT id, name, surname, count(*) AS copies
FROM account_table GROUP BY id, name, surname HAVING count(*) > 1
"""

DEDUPE_REDELIVERIES = """
SELECT DISTINCT msg_id, publish_time, ordering_key, value FROM inbound_messages
"""

PUBLISHER_RETRY_REPORT = """
SELECT value, count(DISTINCT msg_id) AS ids,
       min(publish_time) AS first_publish, max(publish_time) AS last_publish
FROM inbound_messages WHERE value IS NOT NULL
GROUP BY value HAVING count(DISTINCT msg_id) >= 2
"""

SOURCE_MESSAGES = "SELECT msg_id, value FROM inbound_messages"

CHECK_VALID_UTF8 = """
SELECT msg_id, try(decode(data)) IS NOT NULL AS valid FROM wire_messages
"""

REDELIVERY_COUNTS = """
SELECT msg_id, count(*) AS copies FROM inbound_messages GROUP BY msg_id HAVING count(*) > 1
"""

SINK_SCHEMA_CHECK = "SELECT id, name, surname, created FROM legacy_account_table"

"""DuckDB statements that each task runs to encode and decode its texts.

The ``vocabulary`` table (id, bytes) holds the tokens; a token's id is also its merge rank.
"""

# Two tokens can be merged if their concatenated bytes are also a token.
CREATE_MERGES = """
CREATE TABLE merges AS
SELECT head.id AS left_id, tail.id AS right_id, cuts.id AS merged_id
FROM (SELECT id, bytes, unnest(range(1, octet_length(bytes))) AS cut FROM vocabulary) AS cuts
JOIN vocabulary AS head ON head.bytes = cuts.bytes[:cut]
JOIN vocabulary AS tail ON tail.bytes = cuts.bytes[cut + 1:]
"""

# Each row is a token at bytes [start, stop) of its word, with the next token's id. Each iteration
# finds every word's leftmost lowest-rank pair, drops its left row, replaces its right row with the
# merged token, and updates the preceding row's next_id. A word with no mergeable pair is done.
MERGE_PAIRS = """
WITH RECURSIVE tokens(word, start, stop, id, next_id, done) AS (
    SELECT word, start, start + 1, id, next_id, false FROM single_bytes
    UNION ALL
    SELECT
        word,
        CASE WHEN start = pair_middle THEN pair_start ELSE start END,
        stop,
        CASE WHEN start = pair_middle THEN merged_id ELSE id END,
        CASE WHEN stop = pair_start THEN merged_id ELSE next_id END,
        merged_id IS NULL
    FROM tokens
    LEFT JOIN (
        SELECT
            word,
            (min(priority) >> 32)::INTEGER AS merged_id,
            (min(priority) & 4294967295)::INTEGER AS pair_start,
            arg_min(stop, priority) AS pair_middle
        FROM (
            SELECT word, stop, merged_id::BIGINT * 4294967296 + start AS priority
            FROM tokens JOIN merges ON id = left_id AND next_id = right_id
            WHERE NOT done
        )
        GROUP BY word
    ) AS best_pairs USING (word)
    WHERE NOT done AND start IS DISTINCT FROM pair_start
)
SELECT word, id FROM tokens WHERE done ORDER BY word, start
"""

# ``sequences`` has one row per token. Texts with an out-of-vocabulary id are filtered out.
DECODE_SEQUENCES = """
SELECT text_no, unhex(string_agg(digits, '' ORDER BY place)) AS bytes
FROM sequences LEFT JOIN (SELECT id, hex(bytes) AS digits FROM vocabulary) USING (id)
GROUP BY text_no
HAVING count(digits) = count(*)
"""

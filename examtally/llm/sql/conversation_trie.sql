-- The trie of the conversations. Turns with equal numbers go by a hash of their content.
WITH filled AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
),
chats AS (
    SELECT conv_id, list(
        {'role': role, 'text': text}
        ORDER BY turn NULLS FIRST, sha256(concat_ws(':', length(role), role, text))
    ) AS turns
    FROM filled GROUP BY conv_id
)
SELECT * FROM {{trie_nodes}}

SELECT word, count(*) AS occurrences
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents)
GROUP BY word

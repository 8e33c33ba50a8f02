SELECT date_trunc('hour', enqueued_at) AS window_start, publisher, count(*) AS records,
    count(*) - count(doc) AS unreadable, count(doc) - count(transactionId) AS no_id,
    count(transactionId) FILTER (offered = 0) AS no_offers, sum(offered)::BIGINT AS pricings
FROM (SELECT *, coalesce(json_array_length(doc, '$."response.pricings"'), 0) AS offered FROM record)
GROUP BY ALL

-- However the shards are merged, the table holds each device's open period.
-- uses: consent_history
SELECT user_pseudo_id, analytics, marketing, personalization, valid_from_micros AS choice_micros
FROM consent_history
WHERE valid_to_micros IS NULL

-- uses: decoded_messages
SELECT batch_id, count(*) AS messages FROM decoded_messages GROUP BY batch_id

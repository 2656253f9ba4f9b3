WITH checked AS (
    SELECT DISTINCT request_id, coalesce(username <> '' AND email <> '', false) AS complete,
           EXISTS (SELECT * FROM sellers s WHERE lower(s.username) = lower(nullif(r.username, ''))) AS username_taken,
           EXISTS (SELECT * FROM sellers s WHERE lower(s.email) = lower(nullif(r.email, ''))) AS email_taken
    FROM seller_requests r
    WHERE request_type = 'signup'
)
SELECT request_id, username_taken, email_taken,
       CASE WHEN NOT complete THEN 'incomplete' WHEN username_taken THEN 'username_taken'
            WHEN email_taken THEN 'email_taken' ELSE 'available' END AS outcome
FROM checked

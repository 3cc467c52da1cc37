-- uses: white_space
WITH trimmed AS (
    SELECT DISTINCT spaces, submission_id,
           trim(coalesce(COLUMNS('sender_name|email|message'), ''), spaces)
    FROM (SELECT *, (SELECT characters FROM white_space) AS spaces FROM contact_submissions)
)
SELECT * EXCLUDE (spaces), if(sender_name = '', 'Name is required', NULL) AS name_error,
       if(email LIKE '_%@_%._%' AND email NOT LIKE '%@%@%' AND translate(email, spaces, '') = email,
          NULL, 'Invalid email address') AS email_error,
       if(message = '', 'Message cannot be empty', NULL) AS message_error,
       coalesce(name_error, email_error, message_error) IS NULL AS is_valid
FROM trimmed

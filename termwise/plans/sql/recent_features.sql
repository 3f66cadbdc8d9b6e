WITH newest AS (
    SELECT * FROM prediction_log ORDER BY id DESC LIMIT 1000
),
parsed AS (
    SELECT *, CASE WHEN json_valid(features) THEN features END AS j FROM newest
)
SELECT id, logged_at_utc, model_version,
       TRY_CAST(json_extract_string(j, '$.term_number') AS DOUBLE) AS term_number,
       TRY_CAST(json_extract_string(j, '$.enrollment_intensity_numeric') AS DOUBLE) AS enrollment_intensity_numeric,
       TRY_CAST(json_extract_string(j, '$.credits_attempted') AS DOUBLE) AS credits_attempted,
       TRY_CAST(json_extract_string(j, '$.credits_completed') AS DOUBLE) AS credits_completed,
       TRY_CAST(json_extract_string(j, '$.credit_completion_rate') AS DOUBLE) AS credit_completion_rate,
       TRY_CAST(json_extract_string(j, '$.cumulative_credits_attempted') AS DOUBLE) AS cumulative_credits_attempted,
       TRY_CAST(json_extract_string(j, '$.cumulative_credits_completed') AS DOUBLE) AS cumulative_credits_completed,
       TRY_CAST(json_extract_string(j, '$.cumulative_credit_completion_rate') AS DOUBLE) AS cumulative_credit_completion_rate,
       TRY_CAST(json_extract_string(j, '$.term_gpa') AS DOUBLE) AS term_gpa,
       TRY_CAST(json_extract_string(j, '$.cumulative_gpa') AS DOUBLE) AS cumulative_gpa,
       TRY_CAST(json_extract_string(j, '$.gpa_change') AS DOUBLE) AS gpa_change,
       TRY_CAST(json_extract_string(j, '$.academic_momentum') AS DOUBLE) AS academic_momentum,
       TRY_CAST(json_extract_string(j, '$.courses_withdrawn') AS DOUBLE) AS courses_withdrawn,
       TRY_CAST(json_extract_string(j, '$.cumulative_withdrawals') AS DOUBLE) AS cumulative_withdrawals,
       TRY_CAST(json_extract_string(j, '$.courses_repeated') AS DOUBLE) AS courses_repeated,
       TRY_CAST(json_extract_string(j, '$.cumulative_repeats') AS DOUBLE) AS cumulative_repeats,
       TRY_CAST(json_extract_string(j, '$.advising_contact_flag') AS DOUBLE) AS advising_contact_flag,
       TRY_CAST(json_extract_string(j, '$.financial_aid_flag') AS DOUBLE) AS financial_aid_flag,
       TRY_CAST(json_extract_string(j, '$.prior_term_enrolled_flag') AS DOUBLE) AS prior_term_enrolled_flag,
       json_extract_string(j, '$.program') AS program,
       json_extract_string(j, '$.entry_type') AS entry_type,
       json_extract_string(j, '$.record_id') AS record_id
FROM parsed

-- Customer names and places trimmed, space-collapsed and title-cased word by word.
SELECT customer_id,
       nullif(array_to_string(list_transform(string_split(trim(regexp_replace(first_name, '\s+', ' ', 'g')), ' '),
              lambda w: upper(w[1]) || lower(w[2:])), ' '), '') AS first_name,
       nullif(array_to_string(list_transform(string_split(trim(regexp_replace(last_name, '\s+', ' ', 'g')), ' '),
              lambda w: upper(w[1]) || lower(w[2:])), ' '), '') AS last_name,
       nullif(array_to_string(list_transform(string_split(trim(regexp_replace(city, '\s+', ' ', 'g')), ' '),
              lambda w: upper(w[1]) || lower(w[2:])), ' '), '') AS city,
       nullif(array_to_string(list_transform(string_split(trim(regexp_replace(state, '\s+', ' ', 'g')), ' '),
              lambda w: upper(w[1]) || lower(w[2:])), ' '), '') AS state
FROM shop_customers

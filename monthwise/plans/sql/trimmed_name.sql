-- An expression: indicator_name without Unicode white space at its ends.
regexp_replace(indicator_name, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')

-- The double $1 as a decimal with $2 places, rounded half to even.
list_transform([$1::VARCHAR::DECIMAL(38, 22)], lambda digits:
    CASE WHEN regexp_full_match(digits::VARCHAR, '.*\.[0-9]{$2}50*')
          AND regexp_full_match(replace(digits::VARCHAR, '.', ''), '.*[02468]50*')
         THEN trunc(digits, $2) ELSE round(digits, $2) END
)[1]::DECIMAL(18, $2)

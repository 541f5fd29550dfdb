-- Prepared census records with negative ages set to 0.
WITH p AS ({{census_prepare}})
SELECT CASE WHEN age < 0 THEN 0 ELSE age END AS age, workclass, fnlwgt, education, education_num, marital_status, occupation, relationship, race, sex, capital_gain, capital_loss, hours_per_week, native_country, income FROM p

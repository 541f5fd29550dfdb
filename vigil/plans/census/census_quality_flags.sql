-- Census records with age and work-class flags.
SELECT *,
  CASE WHEN age IS NULL THEN 'M' WHEN age < 0 THEN 'I' END AS qa_age,
  CASE WHEN trim(workclass) NOT IN ('Federal-gov', 'Local-gov', 'Never-worked', 'Private', 'Self-emp-inc',
    'Self-emp-not-inc', 'State-gov', 'Without-pay') THEN 'C' END AS qa_workclass
FROM census

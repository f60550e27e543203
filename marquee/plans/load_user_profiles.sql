SELECT user_id, gender, age, occupation, zip,
       CASE WHEN gender IS NULL OR gender NOT IN ('M', 'F') THEN 'gender'
            WHEN age IS NULL OR age NOT IN (1, 18, 25, 35, 45, 50, 56) THEN 'age'
            WHEN occupation IS NULL OR occupation NOT BETWEEN 0 AND 20 THEN 'occupation' END AS problem
FROM user_profiles

SELECT
    p.diagnosis_desc AS earlier_desc, v.diagnosis_desc,
    count(*) AS readmissions,
    readmissions / sum(readmissions) OVER (PARTITION BY p.diagnosis_desc) AS share,
    share * sum(readmissions) OVER () / sum(readmissions) OVER (PARTITION BY v.diagnosis_desc)
        AS lift
FROM visits AS v JOIN visits AS p ON p.patient_id = v.patient_id AND p.place = v.place - 1
WHERE v.flag = 1 AND v.patient_id IN (FROM personal_ids)
GROUP BY p.diagnosis_desc, v.diagnosis_desc

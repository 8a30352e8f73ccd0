WITH rules(priority, phrases, label) AS (VALUES
    (1, 'INJECT|SYRINGE|CARTRIDGE', 'Injectable Product'),
    (2, 'TABLET|ORAL|LOZENGE', 'Oral'),
    (3, 'BUCCAL|SUBLINGUAL', 'Buccal/Sublingual Product'),
    (4, 'INHAL', 'Inhalant Product'),
    (5, 'NASAL', 'Nasal Product'),
    (6, 'OPHTHALMIC', 'Ophthalmic Product'),
    (7, 'TOPICAL', 'Topical Product'),
    (8, 'PATCH|MEDICATED PAD|MEDICATED TAPE', 'Transdermal/Patch Product'),
    (9, 'SUPPOSITORY', 'Suppository Product'),
    (10, 'IMPLANT|INTRAUTERINE SYSTEM', 'Drug Implant Product'),
    (11, 'IRRIGATION', 'Irrigation Product'),
    (12, 'INTRAVESICAL', 'Intravesical Product'),
    (13, 'INTRATRACHEAL', 'Intratracheal Product'),
    (14, 'INTRAPERITONEAL', 'Intraperitoneal Product'),
    (15, '', 'Other')
)
SELECT concept_id_1 AS concept_id, concept_id_2 AS dose_form_id, form.concept_name AS dose_form,
       (SELECT arg_min(label, priority) FROM rules
        WHERE regexp_matches(upper(form.concept_name), phrases)) AS dfg_name
FROM concept_relationship
LEFT JOIN concept form ON form.concept_id = concept_id_2
WHERE relationship_id = 'RxNorm has dose form'

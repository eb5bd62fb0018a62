"""Results of a job stay readable when the job runs again."""

from dossier.plans import model_inputs


def test_earlier_result_survives_a_rerun(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first = model_inputs.fit_scaler_state(spark, root)
    expected = sorted(first.collect())
    again = model_inputs.fit_scaler_state(spark, root)
    assert sorted(first.collect()) == sorted(again.collect()) == expected
